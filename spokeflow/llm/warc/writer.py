"""Write pages as ZIP-packaged web archives with deduplicated payloads."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.files import create_output_dir, write_whole
from spokeflow.llm.texts import map_slices
from spokeflow.llm.warc.records import format_record, payload_digest
from spokeflow.scaling.joins import join_lookup

PAGE_ID_FIELD = "WARC-Page-ID"
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Each partition becomes one package with an archive, an index and a manifest. Among pages that
    share a payload of at least `revisit_from_bytes`, the first by ID (nulls last) and then URL
    is written as a response and the others as revisits of it. Exact duplicate rows produce
    identical records. Null `html` becomes an empty payload, and a page without a URL gets a URN.
    Payloads are never truncated, empty input produces no packages, and extra columns are
    ignored.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "nvl(binary(html), X'') AS payload"
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        pages.filter(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(
            F.expr("min(struct(page_id IS NULL, page_id, url)) AS first"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "content",
            "true AS shared",
            "first.page_id AS first_id",
            "first.url first_url",
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            with write_whole(
                f"{folder}/pages-{TaskContext.get().partitionId():06d}.wacz"
            ) as file:
                count = _write_package(file, chain([first_row], rows), captured_at)
            yield pa.record_batch({"records": [count]})

    pages = join_lookup(pages, originals, ["content"], "left").drop("content")
    return (
        map_slices(pages, write_partition, "records long", "payload")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _write_package(
    file: pa.NativeFile, pages: Iterable[dict], captured_at: datetime
) -> int:
    index_lines: list[bytes] = []
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, entry = _build_record(page, date)
            entry |= {
                "offset": offset,
                "length": len(record),
                "filename": _ARCHIVE.split("/")[1],
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            offset += len(record)
            yield record

    with zipfile.ZipFile(file, "w") as package:
        resources = [
            _write_member(package, _ARCHIVE, zipfile.ZIP_STORED, generate_records()),
            _write_member(
                package, _INDEX, zipfile.ZIP_DEFLATED, [b"".join(sorted(index_lines))]
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index_lines)


def _write_member(
    package: zipfile.ZipFile, path: str, method: int, chunks: Iterable[bytes]
) -> dict:
    """Stream a ZIP member of unknown size into the package and return its manifest entry."""
    entry = zipfile.ZipInfo(path)
    digest = hashlib.sha256()
    entry.compress_type = method
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.split("/")[-1]
    checksum = f"sha256:{digest.hexdigest()}"
    return {"name": name, "path": path, "hash": checksum, "bytes": entry.file_size}


def _build_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build the serialized WARC record and the index entry for a page."""
    page_key = (page["page_id"], page["url"])
    original_key = (page["first_id"], page["first_url"])
    is_revisit = page["shared"] and page_key != original_key
    payload = page["payload"]
    digest = f"sha1:{payload_digest(page['payload'])}"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(*page_key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(*page_key),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(*original_key, digest),
            "WARC-Refers-To-Target-URI": _target_uri(*original_key),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {
        "url": fields["WARC-Target-URI"],
        "mime": mime,
        "status": "200",
        "digest": digest,
    }
    return format_record(fields, block), entry


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>"


def _target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode the URL's whitespace and control characters, which would end the field."""
    return re.sub(
        r"[\s\x00-\x1f]", lambda match: quote(match[0]), url or f"urn:page:{page_id}"
    )


def _surt_key(url: str) -> str:
    """Return a URL's SURT index key: the reversed host labels followed by the path and query."""
    match = re.match(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)", url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )
