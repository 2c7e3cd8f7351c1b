"""Station, zone and snapshot lookups for the map, served from stored tables as JSON records."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import local_date, month_key, parse_iso
from spokeflow.operators.lookups import with_json_record, zone_snapshot
from spokeflow.plans.layout import SERIES, STATIONS, ZONES, read_stored_table
from spokeflow.settings import MAX_CACHE_BYTES, CITY_TZ
from spokeflow.sources import folders
from spokeflow.sources.tables import write_table

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def publish_series(series: DataFrame, data_root: str) -> None:
    """Write the series partitioned by UTC month and sorted by time to enable data skipping."""
    by_month = series.withColumn("month", month_key(local_date("time", "UTC")))
    write_table(by_month, data_root, SERIES, partition_by=["month"], sort_by=["time"])


class MapTables:
    """The stations, zones and series tables under `data_root`, each loaded once on first use.

    Tables within the cache size limit are cached until `close`. Larger tables are read from
    disk with predicate pushdown.
    """

    def __init__(self, spark: SparkSession, data_root: str, tz: str = CITY_TZ):
        self._spark = spark
        self._root = data_root
        self._tz = tz
        self._cached: list[DataFrame] = []

    def __enter__(self) -> MapTables:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the cached tables."""
        while self._cached:
            self._cached.pop().unpersist()

    @cached_property
    def stations(self) -> DataFrame:
        """The station table."""
        return self._load(STATIONS)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone table."""
        return self._load(ZONES)

    @cached_property
    def series(self) -> DataFrame:
        """The series table written by `publish_series`."""
        return self._load(SERIES)

    def list_stations(self) -> DataFrame:
        """Return each station's id and JSON `record`."""
        return with_json_record(self.stations).select("station_id", "record")

    def list_zones(self) -> DataFrame:
        """Return each zone's id and JSON `record`."""
        return with_json_record(self.zones).select("zone_id", "record")

    def snapshot(self, iso_time: str) -> DataFrame:
        """Return each zone's id and JSON `record` at the given time.

        Raises ValueError if `iso_time` is not an ISO 8601 timestamp with an offset.
        """
        micros = (
            self._spark.range(1)
            .select(F.unix_micros(parse_iso(F.lit(iso_time))))
            .first()[0]
        )
        if micros is None:
            raise ValueError(f"not an ISO 8601 time with an offset: {iso_time!r}")
        timestamp = _EPOCH + timedelta(microseconds=micros)
        month_series = self.series.filter(f"month = {timestamp:%Y%m}").drop("month")
        return with_json_record(
            zone_snapshot(month_series, timestamp), self._tz
        ).select("zone_id", "record")

    def _load(self, name: str) -> DataFrame:
        table = read_stored_table(self._spark, self._root, name)
        size_bytes = folders.size_in_bytes(self._spark, f"{self._root}/{name}")
        if size_bytes <= MAX_CACHE_BYTES.of(self._spark):
            self._cached.append(table.cache())
        return table
