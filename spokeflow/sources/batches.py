"""Parquet tables with atomic, idempotent batch writes.

Each batch is written to its own directory and committed by creating a marker file. An
interrupted write leaves the table unchanged, and an already committed batch is skipped. A table
supports one writer at a time; other readers see a snapshot from when they opened it.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from spokeflow.scaling.sieve import apply_bloom_filter
from spokeflow.sources import folders
from spokeflow.sources.schemas import INT, build_schema
from spokeflow.sources.scratch import materialize_for_join, workspace
from spokeflow.sources.tables import write_parquet


class BatchTable:
    """An append-only table with caller-assigned batch IDs, such as delivery numbers.

    If given, `partition_expr` (an integer expression such as a month key) partitions each batch,
    so reads of specific partitions skip all other files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = partition_expr
        markers = folders.list_dir(spark, f"{path}/_finished")
        self.batches = [int(marker.partition("_")[2]) for marker in markers]

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless already committed, overwriting any partial earlier attempt."""
        if batch_id in self.batches:
            return
        df = df.selectExpr(*self.schema.names)
        if self.part is None:
            write_parquet(df, self._folder(batch_id))
        else:
            write_parquet(
                df.withColumn("part", self.part), self._folder(batch_id), ["part"]
            )
        folders.mark(
            self.spark, f"{self.path}/_finished/{len(self.batches):09d}_{batch_id}"
        )
        self.batches.append(batch_id)

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read committed rows, optionally limited to the given batches and partitions."""
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches if batch_ids is None else batch_ids)
        ]
        if partitions is not None:
            partition_dirs = {f"part={partition}" for partition in partitions}
            listings = ((path, folders.list_dir(self.spark, path)) for path in paths)
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in partition_dirs & set(names)
            ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def parts_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values of `df`, or None if the table is unpartitioned."""
        if self.part is None:
            return None
        return df.agg(F.collect_set(self.part)).first()[0]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting upserts and deletes.

    A batch stores only changed rows, so its cost scales with the change rather than the table.
    The table is compacted every `snapshot_every` batches, and reads start from the latest
    snapshot. `partition_expr` works as in `BatchTable` and must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        snapshot_every: int = 24,
    ):
        storage_schema = build_schema(schema, _version=INT, _deleted=BooleanType())
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = BatchTable(
            spark, f"{path}/changes", storage_schema, partition_expr
        )
        self._snapshots = BatchTable(
            spark, f"{path}/snapshots", storage_schema, partition_expr
        )

    @property
    def batches(self) -> list[int]:
        """The committed batch IDs, in commit order."""
        return self._changes.batches

    def upsert(self, batch_id: int, df: DataFrame, delete_when: str = "false") -> None:
        """Upsert one row per key, deleting the keys of rows that match `delete_when`."""
        version = len(self.batches) + 1
        versioned = df.selectExpr(
            "*", f"{version} AS _version", f"{delete_when} AS _deleted"
        )
        self._changes.append(batch_id, versioned)
        if (
            len(self.batches) - max(self._snapshots.batches, default=0)
            >= self._snapshot_every
        ):
            self.compact()

    def compact(self) -> None:
        """Write a full snapshot of the current rows so that reading them is a plain scan."""
        version = len(self.batches)
        snapshot = self.read().selectExpr(
            "*", f"{version} AS _version", "false AS _deleted"
        )
        self._snapshots.append(version, snapshot)

    def add(self, batch_id: int, deltas: DataFrame) -> None:
        """Add signed deltas to the stored counts, deleting keys whose counts all reach zero."""
        if batch_id in self.batches:
            return
        count_cols = [name for name in deltas.columns if name not in self.keys]
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        all_zero = " AND ".join(f"{name} = 0" for name in count_cols)
        net_deltas = (
            deltas.groupBy(*self.keys).agg(*sum_exprs).filter(f"NOT ({all_zero})")
        )
        with workspace(deltas.sparkSession, "change") as scratch:
            net_deltas = scratch.table(net_deltas)
            existing = self.read(
                lambda df: apply_bloom_filter(df, net_deltas, self.keys),
                near=net_deltas,
            )
            flagged_deltas = net_deltas.selectExpr("*", "true AS _changed")
            combined = existing.unionByName(flagged_deltas, allowMissingColumns=True)
            totals = combined.groupBy(*self.keys).agg(
                *sum_exprs, F.bool_or("_changed").alias("_changed")
            )
            self.upsert(batch_id, totals.filter("_changed"), all_zero)

    def changes(self, *batch_ids: int) -> DataFrame:
        """Return the rows inserted or updated by the given committed batches."""
        return (
            self._changes.read(batch_ids)
            .filter("NOT _deleted")
            .drop("_version", "_deleted")
        )

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        before: int | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of just before the committed batch `before`.

        `key_filter` must filter on key columns only. It runs before the shuffle that resolves
        versions, so looking up a few keys does not shuffle the whole table. `near` prunes the
        scan to the partitions that its rows belong to.
        """
        snapshot_version, versions = self._versions(before)
        df = self._stored(
            snapshot_version,
            versions,
            None if near is None else self._changes.parts_of(near),
        )
        return self._current(
            key_filter(df) if key_filter else df, has_changes=bool(versions)
        )

    def find(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows matching `lookup_keys`. Optimised for few matches.

        The key columns serve as an index: they are scanned first, and full rows are then read
        only from the batches that contain the latest version of a matching key.
        """
        snapshot_version, versions = self._versions(before)
        index = self._stored(snapshot_version, versions).select(*self.keys, "_version")
        candidates = apply_bloom_filter(index, lookup_keys, self.keys)
        matches = candidates.join(lookup_keys, self.keys, "left_semi").groupBy(
            *self.keys
        )
        matches, hint = materialize_for_join(
            matches.agg(F.max("_version").alias("_version"))
        )
        matched_versions = matches.agg(F.collect_set("_version")).first()[0]
        df = self._stored(
            snapshot_version if snapshot_version in matched_versions else 0,
            sorted(set(matched_versions) - {snapshot_version}),
        )
        if hint != "broadcast":
            df = apply_bloom_filter(df, matches, self.keys)
        df = df.join(matches.hint(hint), matches.columns, "left_semi").select(
            *df.columns
        )
        return self._current(df.filter("NOT _deleted"), has_changes=False)

    def _versions(self, before: int | None) -> tuple[int, range]:
        """Return the base snapshot version (0 if none) and the change versions after it."""
        version = len(self.batches) if before is None else self.batches.index(before)
        snapshot_version = max(
            (v for v in self._snapshots.batches if v <= version), default=0
        )
        return snapshot_version, range(snapshot_version + 1, version + 1)

    def _stored(
        self,
        snapshot_version: int,
        versions: Sequence[int],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        df = self._changes.read(
            [self.batches[version - 1] for version in versions], partitions
        )
        return (
            df.unionByName(self._snapshots.read([snapshot_version], partitions))
            if snapshot_version
            else df
        )

    def _current(self, df: DataFrame, has_changes: bool) -> DataFrame:
        if has_changes:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(version_window))
            df = df.filter("_age = 1 AND NOT _deleted")
        return df.drop("_version", "_deleted", "_age")
