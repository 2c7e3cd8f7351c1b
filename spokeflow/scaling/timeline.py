"""Window functions over time series that may be too long for a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.times import MICROS_PER_HOUR
from spokeflow.settings import MAX_SERIES_ROWS_PER_WINDOW
from spokeflow.sources.scratch import materialize

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

_UNKEYED_SPAN_MICROS = 28 * 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class TimeSeriesWindow:
    """Window operations over one series per key, ordered by a `time` that is unique per key.

    If every series is short, each is a single window partition. Otherwise, all series are split
    into time spans of `span_micros`, and each span gets only the history it needs from earlier ones.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    span_micros: int | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str] = ("zone_id",)) -> TimeSeriesWindow:
        """Choose the span size from series length and density, dropping rows with a null `time`."""
        df = df.filter("time IS NOT NULL")
        if not keys:
            return cls(df, (), _UNKEYED_SPAN_MICROS)
        max_rows = MAX_SERIES_ROWS_PER_WINDOW.of(df.sparkSession)
        step_sql = "(double(unix_micros(max(time))) - unix_micros(min(time))) / count(*) AS step"
        series_stats = df.groupBy(*keys).agg(
            F.expr("count(*) AS length"), F.expr(step_sql)
        )
        densest = series_stats.filter(f"length > {max_rows}").orderBy("step").first()
        if densest is None:
            return cls(df, tuple(keys), None)
        return cls(
            df,
            tuple(keys),
            max(1, math.ceil(max_rows * min(densest.step, MICROS_PER_HOUR))),
        )

    def look_back(self, max_lag: int, build_columns: WindowColumns) -> TimeSeriesWindow:
        """Add window columns that use the current row and at most `max_lag` preceding rows."""
        if self.span_micros is None:
            return replace(
                self, rows=self.rows.withColumns(build_columns(self._in_order()))
            )

        spans = self._in_spans()
        descending_window = Window.partitionBy(*self.keys, "_span").orderBy(
            F.desc("time")
        )
        ranked_df = spans.withColumn("_age", F.row_number().over(descending_window))
        target_spans = F.collect_set("_span").over(
            self._in_order().rowsBetween(1, max_lag)
        )
        overlap_df = (
            ranked_df.filter(f"_age <= {max_lag}")
            .withColumn("_readers", F.array_remove(target_spans, F.col("_span")))
            .withColumn("_span", F.explode("_readers"))
            .drop("_readers")
        )
        df = spans.unionByName(overlap_df, allowMissingColumns=True)
        df = df.withColumns(build_columns(self._in_order("_span")))
        return replace(self, rows=df.filter("_age IS NULL").drop("_span", "_age"))

    def fill_forward(self, columns: Sequence[str]) -> TimeSeriesWindow:
        """Forward-fill nulls with each column's last non-null value, with unbounded lookback."""

        def get_last_non_null(window: WindowSpec, frame_end: int) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: F.last(name, ignorenulls=True).over(frame) for name in columns
            }

        if self.span_micros is None:
            return replace(
                self, rows=self.rows.withColumns(get_last_non_null(self._in_order(), 0))
            )

        # The window over the whole series processes only one row per span.
        # Use a struct as the join key to make the join null-safe.
        partition_key = F.struct(F.struct(*self.keys).alias("series"), "_span")
        spans = self._in_spans().withColumn("_part", partition_key)
        closing_values = spans.groupBy("_part").agg(
            *(
                F.max_by(c, F.when(F.isnotnull(c), F.col("time"))).alias(c)
                for c in columns
            )
        )
        series_window = Window.partitionBy("_part.series").orderBy("_part._span")
        opening_values = closing_values.withColumns(
            get_last_non_null(series_window, -1)
        ).select("_part", F.struct(*columns).alias("_opening"))
        filled_in_span = get_last_non_null(
            Window.partitionBy("_part").orderBy("time"), 0
        )
        df = spans.join(opening_values, "_part").withColumns(
            {
                name: F.coalesce(filled_in_span[name], f"_opening.{name}")
                for name in columns
            }
        )
        return replace(self, rows=df.drop("_span", "_part", "_opening"))

    def mark_runs(
        self, output_column: str, continues_run: Callable[[WindowSpec], Column]
    ) -> TimeSeriesWindow:
        """Add each run's start time as `output_column`; rows matching `continues_run` extend a run."""

        def mark_run_start(window: WindowSpec) -> dict[str, Column]:
            return {
                output_column: F.when(continues_run(window), None).otherwise(
                    F.col("time")
                )
            }

        marked = self.look_back(1, mark_run_start)
        if self.span_micros is not None:
            # Materialize because forward-filling across spans scans its input twice.
            marked = replace(marked, rows=materialize(marked.rows))
        return marked.fill_forward([output_column])

    def _in_order(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy("time")

    def _in_spans(self) -> DataFrame:
        return self.rows.withColumn(
            "_span", F.expr(f"unix_micros(time) div {self.span_micros}")
        )


def forward_fill(
    df: DataFrame, columns: Sequence[str] = ("visibility",), keys: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls in time order within each key, leaving leading nulls unchanged."""
    return TimeSeriesWindow.of(df, keys).fill_forward(columns).rows
