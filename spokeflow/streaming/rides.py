"""Streaming jobs for ride records: cleaning, deduplication and late-data routing."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.times import SECONDS_PER_HOUR
from spokeflow.operators.rides import clean_trips
from spokeflow.session import run_concurrently
from spokeflow.settings import CITY_TZ
from spokeflow.sources import feeds
from spokeflow.sources.batches import BatchTable
from spokeflow.sources.schemas import CLEAN_RIDES, INT, LONG, RIDE_COLUMNS, build_schema
from spokeflow.sources.tables import read_table, create_local_df
from spokeflow.streaming.job import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)


def create_clean_rides_job(
    raw_trips: DataFrame, path: str, tz: str = CITY_TZ
) -> StreamJob:
    """Clean rides from `feeds.stream_trip_files` and append them to Parquet exactly once."""
    return StreamJob(
        clean_trips(feeds.filter_well_formed(feeds.parse_trip_fields(raw_trips, tz))),
        path,
        lambda writer: writer.format("parquet").option("path", f"{path}/table"),
        lambda: read_table(raw_trips.sparkSession, path, "table", CLEAN_RIDES),
    )


def distinct_rides(rides: DataFrame, path: str) -> StreamJob:
    """Deduplicate and append ride records, regardless of how late duplicates arrive.

    The state store holds a 256-bit digest of each record seen. Each Arrow batch is deduplicated
    before the shuffle, so a heavily duplicated record does not cause skew.
    """
    # Length prefixes keep field boundaries unambiguous and distinguish values from the null marker.
    fields = (
        f"nvl(octet_length(string({c})) || ':' || string({c}), '-')"
        for c in RIDE_COLUMNS
    )
    digest_expr = f"unhex(sha2(concat({', '.join(fields)}), 256)) AS digest"
    records = rides.selectExpr(*RIDE_COLUMNS, digest_expr)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    deduped = records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["digest"]
    )
    return create_append_job(deduped.drop("digest"), path)


class LateRideSplitter:
    """Route each clean ride to `on_time` or `late` using the watermark from earlier deliveries.

    The watermark trails the latest end hour delivered so far by `grace_hours`. Deliveries must
    arrive in ascending order and must not span micro-batches.
    """

    _RIDES = build_schema(CLEAN_RIDES, delivery=INT)
    _PROGRESS = build_schema(delivery=INT, closed_before=LONG, closed_after=LONG)

    def __init__(
        self, rides: DataFrame, path: str, grace_hours: int = 24, tz: str = CITY_TZ
    ):
        spark = rides.sparkSession
        self.on_time = BatchTable(spark, f"{path}/on_time", self._RIDES)
        self.late = BatchTable(spark, f"{path}/late", self._RIDES)
        self.job = create_foreach_batch_job(
            clean_trips(rides, tz), path, self._split, self.summary
        )
        self._grace_seconds = grace_hours * SECONDS_PER_HOUR
        self._progress = BatchTable(spark, f"{path}/progress", self._PROGRESS)
        self._closed = self._progress.read().agg(F.max("closed_after")).first()[0]

    def summary(self) -> DataFrame:
        """Return the watermark and the counts of stored on-time and late rides per delivery."""
        rides = self.on_time.read().selectExpr("delivery", "false AS is_late")
        rides = rides.union(self.late.read().selectExpr("delivery", "true"))
        counts = rides.groupBy("delivery").agg(
            F.expr("count_if(NOT is_late) AS on_time_rides"),
            F.expr("count_if(is_late) AS late_rides"),
        )
        progress = self._progress.read().groupBy("delivery")
        return progress.agg(
            F.expr("timestamp_seconds(min(closed_before)) AS closed_before")
        ).join(counts, "delivery")

    def _split(self, trips: DataFrame, batch_id: int) -> None:
        if batch_id in self._progress.batches:
            return
        latest_hours = trips.groupBy("delivery").agg(
            F.unix_seconds(F.max("ended_at_full"))
        )
        watermark = self._closed
        progress = []
        late_conditions = ["false"]
        for delivery, latest_hour in sorted(latest_hours.collect()):
            next_watermark = latest_hour - self._grace_seconds
            if watermark is not None:
                late_conditions.append(
                    f"delivery = {delivery} AND unix_seconds(ended_at) < {watermark}"
                )
                next_watermark = max(next_watermark, watermark)
            progress.append((delivery, watermark, next_watermark))
            watermark = next_watermark

        is_late = F.expr(" OR ".join(late_conditions))
        run_concurrently(
            trips.sparkSession,
            [
                lambda: self.on_time.append(batch_id, trips.filter(~is_late)),
                lambda: self.late.append(batch_id, trips.filter(is_late)),
            ],
        )
        self._progress.append(
            batch_id, create_local_df(trips.sparkSession, progress, self._PROGRESS)
        )
        self._closed = watermark
