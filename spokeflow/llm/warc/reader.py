"""Read ZIP-packaged web archives by loading their indexes, then fetching only selected records."""

import json
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.llm.files import list_files, open_random_access
from spokeflow.llm.warc.records import (
    GZIP_WBITS,
    parse_record,
    payload_digest,
    scan_record_ranges,
)
from spokeflow.llm.warc.zip_directory import (
    STORED,
    ZipMember,
    content,
    data_offset,
    read_central_directory,
)
from spokeflow.scaling.joins import join_lookup
from spokeflow.session import get_parallelism
from spokeflow.sources.scratch import materialize_as_parquet

INDEX_SCHEMA = (
    "path string, member string, offset long, length long, url string, mime string"
)
RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, refers_to string,
    url string, fields map<string, string>, status int, payload binary, payload_digest string,
    error string"""

_SPLIT_SCHEMA = """path string, name string, method int, packed_size long, header_offset long,
    start long, end long"""
_ARCHIVE_NAME_PATTERN = r"\.warc(\.gz)?$"
_INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
_STRIPE_BYTES = 4 << 20
_BYTES_PER_TASK = 64 << 20
# Reading through a gap of up to this size is cheaper than issuing another range request.
_MAX_GAP_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000


def read_index(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return one row per record in the packages under `folder`, with its byte range in the package.

    Only ZIP directories and indexes are read, except that unindexed archives are scanned and
    their rows have null `url` and `mime`. Package members and stripes of uncompressed indexes are
    distributed across tasks. The result is empty if the folder has no packages. A file that is
    not a ZIP, or whose archives do not use the STORED method, raises an error with its path.
    """
    packages = list_files(spark, folder, pattern).select("path")
    splits = materialize_as_parquet(
        _flat_map_packages(packages, _list_splits, _SPLIT_SCHEMA), "archive-members"
    )
    is_archive = F.col("name").rlike(_ARCHIVE_NAME_PATTERN)
    entries = _flat_map_packages(
        _repartition_splits(splits.where(~is_archive)),
        _read_index_entries,
        INDEX_SCHEMA,
    )
    entries = materialize_as_parquet(entries, "archive-entries")

    indexed_archives = entries.selectExpr("path", "member AS name").distinct()
    unindexed_archives = join_lookup(
        splits.where(is_archive), indexed_archives, ["path", "name"], "anti"
    )
    if unindexed_archives.isEmpty():
        return entries
    return entries.union(
        _flat_map_packages(
            _repartition_splits(unindexed_archives), _scan_archive_entries, INDEX_SCHEMA
        )
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each row of an optionally filtered index, ignoring extra columns.

    Rows are partitioned by package and stripe, so large packages are read in parallel, and nearby
    records are fetched in one request. `payload_digest` is computed from the bytes read; both it
    and `payload` are null for revisits. Corrupt records have only `path`, `offset` and `error`.
    Duplicate rows are not deduplicated, and rows without a byte range are skipped.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    index = materialize_as_parquet(
        index.select("path", "offset", "length").dropna(), "archive-index"
    )
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        get_parallelism(index.sparkSession), total_bytes // _BYTES_PER_TASK
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, package_entries in groupby(entries, itemgetter("path")):
            with open_random_access(path) as file:
                for group in _group_nearby_entries(package_entries):
                    yield pa.RecordBatch.from_pylist(
                        _read_entry_group(file, group), arrow_schema
                    )

    partitioned_index = index.repartition(
        num_partitions, "path", F.expr(f"offset DIV {_STRIPE_BYTES}")
    )
    return partitioned_index.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add `original`, a struct of the given columns from the record that each revisit refers to.

    It is null for non-revisit records and when the original is missing. Prune unneeded columns
    first, because the whole input is materialized to avoid reading the archives twice.
    """
    records = materialize_as_parquet(records.drop("original"), "archive-records")
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    originals = (
        join_lookup(records, referenced_ids, ["record_id"], "semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
        .select(
            "refers_to",
            *(F.col("original")[name].alias(f"_of_{name}") for name in columns),
        )
        .withColumn("_found", F.lit(True))
    )
    resolved = join_lookup(records, originals, ["refers_to"], "left")
    original = F.struct(*(F.col(f"_of_{name}").alias(name) for name in columns))
    return resolved.select(
        *records.columns, F.when(F.col("_found"), original).alias("original")
    )


def _flat_map_packages(
    df: DataFrame, read_fn: Callable[[pa.NativeFile, dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Call `read_fn` with each row and the open package at its `path`, and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_package(row: dict) -> Iterator[dict]:
        with open_random_access(row["path"]) as file:
            try:
                yield from (
                    {"path": row["path"], **result} for result in read_fn(file, row)
                )
            except (ValueError, KeyError, struct.error, zlib.error) as error:
                raise ValueError(
                    f"{row['path']} is not a readable package: {error}"
                ) from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in read_package(row)
        )
        while batch_rows := list(islice(results, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(read_partition, schema)


def _repartition_splits(splits: DataFrame) -> DataFrame:
    total_bytes = splits.selectExpr("nvl(sum(end - start), 0)").first()[0]
    num_partitions = max(
        get_parallelism(splits.sparkSession), total_bytes // _BYTES_PER_TASK
    )
    return splits.repartition(num_partitions, "path", "name", "start")


def _list_splits(file: pa.NativeFile, _package: dict) -> Iterator[dict]:
    """Yield independently readable splits, from `start` to `end`, of each archive and index."""
    for member in read_central_directory(file):
        size = member.packed_size
        if re.search(_ARCHIVE_NAME_PATTERN, member.name):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is compressed as a whole, so it has no ranges"
                )
            yield {**member._asdict(), "start": 0, "end": size}
        elif re.search(_INDEX_NAME_PATTERN, member.name):
            split_size = _STRIPE_BYTES if _is_uncompressed(member) else max(size, 1)
            for start in range(0, size, split_size):
                yield {
                    **member._asdict(),
                    "start": start,
                    "end": min(start + split_size, size),
                }


def _read_index_entries(file: pa.NativeFile, part: dict) -> Iterator[dict]:
    archives = {
        member.name: member
        for member in read_central_directory(file)
        if re.search(_ARCHIVE_NAME_PATTERN, member.name)
    }
    # An index may reference an archive by its full path in the package or by its basename.
    archives = {
        name.rpartition("/")[2]: member for name, member in archives.items()
    } | archives
    get_data_offset = cache(partial(data_offset, file))
    for line in _read_index_lines(
        file, _split_to_member(part), part["start"], part["end"]
    ):
        if line.startswith(b"!") or b" {" not in line:
            continue
        entry = json.loads(line[line.index(b" {") :])
        archive = archives[entry["filename"]]
        byte_range = {
            "offset": get_data_offset(archive) + int(entry["offset"]),
            "length": int(entry["length"]),
        }
        yield {
            "member": archive.name,
            **byte_range,
            "url": entry.get("url"),
            "mime": entry.get("mime"),
        }


def _scan_archive_entries(file: pa.NativeFile, part: dict) -> Iterator[dict]:
    archive = _split_to_member(part)
    for offset, length in scan_record_ranges(
        file, data_offset(file, archive), archive.packed_size
    ):
        yield {"member": archive.name, "offset": offset, "length": length}


def _split_to_member(part: dict) -> ZipMember:
    return ZipMember(*(part[field] for field in ZipMember._fields))


def _is_uncompressed(index: ZipMember) -> bool:
    return index.method == STORED and not index.name.endswith(".gz")


def _read_index_lines(
    file: pa.NativeFile, index: ZipMember, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines that begin in `[start, end)`, or all lines if the index is compressed."""
    if not _is_uncompressed(index):
        yield from _iter_lines(content(file, index), index.name.endswith(".gz"))
        return
    # Start one byte early to detect whether a line begins exactly at the split boundary.
    offset = max(start - 1, 0)
    for line in _iter_lines(content(file, index, skip=offset), gzipped=False):
        if offset >= end:
            return
        if offset >= start:
            yield line
        offset += len(line) + 1


def _iter_lines(chunks: Iterable[bytes], gzipped: bool) -> Iterator[bytes]:
    remainder = b""
    for chunk in _gunzip(chunks) if gzipped else chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)


def _group_nearby_entries(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group offset-sorted entries that are close enough to fetch in a single range read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > _MAX_GAP_BYTES
            or entry["offset"] - group[0]["offset"] > _STRIPE_BYTES
            or len(group) == _ENTRIES_PER_BATCH
        ):
            yield group
            group = []
        group.append(entry)
    yield group


def _read_entry_group(file: pa.NativeFile, entries: list[dict]) -> list[dict]:
    start = entries[0]["offset"]
    data = file.read_at(
        max(entry["offset"] + entry["length"] for entry in entries) - start, start
    )
    entry_offsets = ((entry, entry["offset"] - start) for entry in entries)
    return [
        entry | _record_to_row(data[offset : offset + entry["length"]])
        for entry, offset in entry_offsets
    ]


def _record_to_row(data: bytes) -> dict:
    try:
        fields, status, payload = parse_record(data)
    except ValueError as error:
        return {"error": str(error)}
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "status": status,
    }
    if record["record_type"] == "revisit":
        return record
    return record | {"payload": payload, "payload_digest": payload_digest(payload)}
