"""Tests for cleaning, time series and feature operators, using hand-computed expected values."""

import pytest

from spokeflow.operators import (
    features,
    flows,
    occupancy,
    rides,
    series,
    spells,
    weather,
)
from spokeflow.scaling.timeline import forward_fill
from spokeflow.sources import schemas
from spokeflow.sources.tables import create_local_df
from tests.support import HOUR, make_df, ride, to_sorted_tuples, utc, make_zone_rows


@pytest.fixture
def clean(spark):
    return lambda *rows: rides.clean_trips(
        make_df(spark, list(rows), schemas.DELIVERED_RIDES)
    )


def test_duration_bounds_are_inclusive(clean):
    end_times = [
        "08-01 08:09:59",
        "08-01 08:10:00",
        "08-02 08:10:00.9",
        "08-02 08:10:01",
    ]
    valid_df = clean(
        *(ride(ended=f"2023-{end}") for end in end_times), ride(ended_at=None)
    )
    assert to_sorted_tuples(valid_df, "duration") == [(0,), (24,)]


def test_duration_uses_elapsed_time_across_dst_transitions(clean):
    spring_forward_ride = ride("2023-03-12 01:50", "2023-03-12 03:10")
    valid_df = clean(spring_forward_ride, ride("2023-11-05 01:50", "2023-11-05 01:10"))
    assert to_sorted_tuples(valid_df, "duration", "ended_at_full") == [
        (1 / 3, utc("2023-03-12 07:00"))
    ]


def test_hourly_flows_count_departures_and_arrivals_independently(clean):
    result = flows.station_hourly_flows(
        clean(ride("2023-08-01 08:55"), ride(goal=None))
    )
    noon = utc("2023-08-01 12:00")
    assert to_sorted_tuples(result) == [("A", noon, 2, 0), ("B", noon + HOUR, 0, 1)]


def test_simultaneous_arrival_and_departure_need_no_extra_bike(clean):
    trips_df = clean(
        ride("2023-08-01 08:00", origin="B", goal="A"), ride("2023-08-01 08:10")
    )
    result = occupancy.station_daily_swing(trips_df)
    assert to_sorted_tuples(result, "station_id", "bikes_needed", "docks_needed") == [
        ("A", 0, 0),
        ("B", 1, 0),
    ]


def test_long_ride_counts_as_active_in_every_overlapping_hour(clean):
    trips_df = clean(
        ride("2023-08-01 08:30", "2023-08-01 11:00"), ride("2023-08-01 10:20")
    )
    assert to_sorted_tuples(
        occupancy.bikes_in_use(trips_df), "peak_at", "peak_rides"
    ) == [
        (utc("2023-08-01 12:30"), 1),
        (utc("2023-08-01 13:00"), 1),
        (utc("2023-08-01 14:20"), 2),
    ]


def test_legacy_weather_time_is_five_hours_early_in_winter(spark):
    weather_df = make_df(
        spark, [{"dt": 1672574400}, {"dt": 2**62}], schemas.WEATHER_FEED
    )
    assert to_sorted_tuples(weather.clean_weather(weather_df), "time") == [
        (utc("2023-01-01 12:00"),)
    ]
    shifted_df = weather.clean_weather(weather_df, "America/New_York")
    assert to_sorted_tuples(shifted_df, "time") == [(utc("2023-01-01 07:00"),)]


def test_dropped_duplicate_reading_is_not_used_for_forward_fill(spark):
    rows = [
        {"dt": 0, "temp": 1.0},
        {"dt": 0, "temp": 2.0, "visibility": 9.0},
        {"dt": 3600},
    ]
    cleaned_df = weather.clean_weather(make_df(spark, rows, schemas.WEATHER_FEED))
    assert to_sorted_tuples(cleaned_df, "temp", "visibility") == [
        (None, None),
        (1.0, None),
    ]


def test_forward_fill_propagates_across_all_null_time_buckets(spark):
    values = [None, 5.0, None, None, 7.0]
    rows = [
        (utc("2023-01-01") + 2_000 * i * HOUR, value) for i, value in enumerate(values)
    ]
    filled_df = forward_fill(
        create_local_df(spark, rows, "time timestamp, visibility double")
    )
    assert [value for _, value in to_sorted_tuples(filled_df)] == [None, 5, 5, 5, 7]


def test_only_dense_series_keeps_rides_in_hours_without_weather(spark):
    noon = utc("2023-08-01 12:00")
    zones_df = create_local_df(spark, [(1, 40.7, -74.0)], schemas.ZONES)
    flows_df = create_local_df(spark, [(1, noon + HOUR, 3, 2)], schemas.ZONE_FLOWS)
    weather_df = make_df(
        spark, [{"time": noon}, {"time": noon + 2 * HOUR}], schemas.CLEAN_WEATHER
    )

    assert to_sorted_tuples(
        series.zone_series(flows_df, weather_df, zones_df), "demand"
    ) == [(0,), (0,)]
    dense_df = series.zone_series(flows_df, weather_df, zones_df, dense=True)
    assert to_sorted_tuples(dense_df, "demand", "has_weather") == [
        (0, True),
        (0, True),
        (3, False),
    ]


@pytest.mark.parametrize(
    ("causal", "means", "maxima", "changes"),
    [
        (False, (1, 2.5, 1, 7 / 3), (1, 4, 4, 5), (None, 3, -6, 7)),
        (True, (None, 1, 2.5, 1), (None, 1, 4, 4), (None, None, 3, -6)),
    ],
)
def test_history_features_use_row_based_windows(spark, causal, means, maxima, changes):
    labelled_df = features.with_net_demand(
        make_df(spark, make_zone_rows([1, 4, None, -2, 5]), schemas.SERIES)
    )
    result = features.with_history_features(labelled_df, causal)
    rows = to_sorted_tuples(
        result, "time", "lag_1", "rolling_3h_mean", "rolling_24h_max", "delta_1h"
    )
    _, *columns = zip(*rows)
    assert columns == [(None, 1, 4, -2), means, maxima, changes]


def test_training_skips_first_week_and_cutoff_row_is_in_test_set(spark):
    df = make_df(
        spark, make_zone_rows([1] * 170, start="2023-09-23 23:00"), schemas.SERIES
    )
    train_df, test_df = features.time_split(features.build_training_data(df))
    assert to_sorted_tuples(train_df, *features.CALENDAR_FEATURES) == [(23, 5, 9, 1)]
    assert to_sorted_tuples(test_df, *features.CALENDAR_FEATURES) == [(0, 6, 10, 1)]


def test_weather_spell_ends_on_null_but_not_on_missing_hour(spark):
    conditions = ["Clear", "-", "Clear", None, None, "Clear"]
    df = make_df(
        spark,
        make_zone_rows([1, None, 1, 1, 1, 1], weather_main=conditions),
        schemas.SERIES,
    )
    result = to_sorted_tuples(
        spells.weather_spells(df), "spell_start", "spell_end", "row_count"
    )
    hours = [(start.hour, end.hour, row_count) for start, end, row_count in result]
    assert hours == [(0, 3, 2), (3, 4, 1), (4, 5, 1), (5, 6, 1)]


def test_sort_chronologically_with_limit_returns_earliest_rows(spark):
    df = make_df(
        spark,
        make_zone_rows([1, 2], zone_id=9) + make_zone_rows([3, 4], zone_id=2),
        schemas.SERIES,
    )
    preview_df = series.sort_chronologically(df, limit=3)
    assert to_sorted_tuples(preview_df, "position", "demand") == [
        (1, 3),
        (2, 1),
        (3, 4),
    ]
