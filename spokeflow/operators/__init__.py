"""DataFrame-to-DataFrame operators on rides, weather, stations, zones and the zone time series."""
