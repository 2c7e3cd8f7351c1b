"""Joins of large, skewed fact tables to lookups, with the strategy chosen by measured size."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spokeflow.functions.columns import row_hash
from spokeflow.sources.scratch import materialize_for_join


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table; `small` is true if it fits within the broadcast limit."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize the DataFrame and measure its size once, for reuse across joins."""
        materialized_df, hint = materialize_for_join(df)
        return cls(materialized_df, hint == "broadcast")

    def renamed(self, *names: str) -> "Lookup":
        """Return the lookup with its columns renamed."""
        return Lookup(self.rows.toDF(*names), self.small)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Equi-join `facts` to the lookup (inner, left, semi or anti), with an optional condition.

        A small lookup is broadcast. Otherwise, fact rows are first counted per join key, and only
        the hot keys are salted.
        """
        if self.small:
            return _equi_join(facts, self.rows.hint("broadcast"), on, how, condition)
        salting = Spread.of(facts.groupBy(*on).count(), on)
        return salting.join(facts, self.rows, how, condition)

    def join_amounts(
        self,
        facts: DataFrame,
        on: Sequence[str],
        measures: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join facts whose `measures` will be summed and that have few groups per join key.

        If the join needs a shuffle, the facts are pre-aggregated by all non-measure columns,
        which removes the skew.
        """
        if self.small:
            return self.join(facts, on, how)
        grouped = facts.groupBy(*facts.drop(*measures).columns)
        sums = grouped.agg(*(F.sum(name).alias(name) for name in measures))
        return Spread(on, {}).join(sums, self.rows, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `facts` to a single-use lookup. See `Lookup.join`."""
    return Lookup.of(lookup).join(facts, on, how, condition)


@dataclass(frozen=True)
class Spread:
    """A salting plan: the salt bucket count per hot key hash. Other keys are not split."""

    on: Sequence[str]
    ways: dict[int, int]

    @classmethod
    def of(cls, key_counts: DataFrame, on: Sequence[str]) -> "Spread":
        """Build a salting plan from the `count` of fact rows per key.

        A key is hot if it would fill more than half of an average shuffle partition, so there are
        at most twice as many hot keys as shuffle partitions, regardless of table size.
        """
        max_hot_keys = 2 * int(
            key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        observation = Observation()
        top_keys = (
            key_counts.observe(observation, F.sum("count").alias("rows"))
            .select(F.xxhash64(*on), "count")
            .orderBy(F.desc("count"))
            .take(max_hot_keys)
        )
        if not top_keys:
            return cls(on, {})
        threshold = ceil(observation.get["rows"] / max_hot_keys)
        return cls(
            on,
            {
                key_hash: ceil(count / threshold)
                for key_hash, count in top_keys
                if count > threshold
            },
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Sort-merge join the tables, replicating each hot key's lookup rows per salt bucket.

        A fact row's salt is derived from its content and partition ID, so it is stable across
        task retries.
        """
        if not self.ways:
            return _equi_join(facts, lookup.hint("merge"), self.on, how, condition)
        salt = F.pmod(row_hash(facts, F.spark_partition_id()), self._ways_of(self.on))
        cast_keys = [F.col(key).try_cast(facts.schema[key].dataType) for key in self.on]
        lookup_salts = F.explode(F.sequence(F.lit(0), self._ways_of(cast_keys) - 1))
        return _equi_join(
            facts.withColumn("_salt", salt.cast("int")),
            lookup.withColumn("_salt", lookup_salts).hint("merge"),
            [*self.on, "_salt"],
            how,
            condition,
        ).drop("_salt")

    def _ways_of(self, key_columns: Sequence[Column | str]) -> Column:
        bucket_counts = F.expr(
            f"map({', '.join(f'{hot_hash}L, {n}' for hot_hash, n in self.ways.items())})"
        )
        key_hash = F.xxhash64(*key_columns)
        return F.when(key_hash.isin(*self.ways), bucket_counts[key_hash]).otherwise(1)


def _equi_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    lookup = lookup.withColumnsRenamed(key_aliases)
    joined = facts.join(
        lookup, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop(*key_aliases.values())
