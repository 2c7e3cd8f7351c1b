"""Bike-share demand analytics and forecasting on Apache Spark."""
