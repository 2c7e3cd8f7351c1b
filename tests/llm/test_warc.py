"""Tests for ZIP-packaged WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from spokeflow.llm.queries import archive_round_trip
from spokeflow.llm.warc import zip_directory
from spokeflow.llm.warc.reader import read_index, read_records
from spokeflow.llm.warc.writer import write_packages
from spokeflow.sources.tables import create_local_df
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def get_payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(url: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    files = {
        "a": b"",
        "é/b": b"text " * 500_000,
        "c": random.Random(0).randbytes(300),
        "d": b"x",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"decoy" * 9
        for name, data in files.items():
            compression = zipfile.ZIP_DEFLATED if "b" in name else zipfile.ZIP_STORED
            package.writestr(name, data, compression)

    file = pa.BufferReader(buffer.getvalue())
    actual = {
        m.name: b"".join(zip_directory.content(file, m))
        for m in zip_directory.read_central_directory(file)
    }
    assert actual == files and (b"PK\x06\x06" in buffer.getvalue()) == zip64


@pytest.mark.parametrize("data", [b"", b"PK\x05\x06", b"no archive" * 9])
def test_rejects_invalid_zip_file(data):
    with pytest.raises(ValueError, match="ZIP"):
        zip_directory.read_central_directory(pa.BufferReader(data))


def test_reads_third_party_archives_with_and_without_index(spark, tmp_path):
    blocks = {
        "http://a": b"first",
        "http://b": random.Random(0).randbytes(70_000),
        "http://c": b"",
    }
    uncompressed = [make_warc_record(*item) for item in blocks.items()]
    compressed = list(map(gzip.compress, uncompressed))
    entry = {
        "url": "http://b",
        "offset": str(len(compressed[0])),
        "length": str(len(compressed[1])),
    }
    index = f'!meta 0 {{}}\nb)/ 2020 {json.dumps({**entry, "filename": "listed.warc.gz"})}'.encode()
    with zipfile.ZipFile(tmp_path / "with space.zip", "w") as package:
        package.writestr("archive/listed.warc.gz", b"".join(compressed))
        package.writestr("archive/unlisted.warc.gz", b"".join(compressed))
        package.writestr("archive/plain.warc", b"".join(uncompressed) + b"torn")
        package.writestr(
            "indexes/a.cdx.gz", gzip.compress(index[:9]) + gzip.compress(index[9:])
        )

    records = read_records(read_index(spark, str(tmp_path)))
    expected = [*blocks.items(), *blocks.items(), ("http://b", blocks["http://b"])]
    assert to_sorted_tuples(
        records.filter("error IS NULL"), "url", "payload"
    ) == sorted(expected)
    assert to_sorted_tuples(records.filter("error IS NOT NULL"), "error") == [
        ("no WARC record starts here",)
    ]


@pytest.mark.parametrize("line_bytes", [4_096, 5_000])
def test_large_package_is_read_by_multiple_tasks(spark, tmp_path, line_bytes):
    records = [make_warc_record(f"http://{n:04}", b"text") for n in range(3_000)]
    record_size = len(records[0])
    entries = (
        {"filename": "a.warc", "offset": n * record_size, "length": record_size}
        for n in range(3_000)
    )
    lines = (f"key 2020 {json.dumps(entry)}".ljust(line_bytes - 1) for entry in entries)
    with zipfile.ZipFile(tmp_path / "large.wacz", "w") as package:
        package.writestr("archive/a.warc", b"".join(records))
        package.writestr("indexes/index.cdxj", "\n".join(lines))
        for n in range(20):
            package.writestr(
                f"archive/unlisted-{n}.warc", make_warc_record(f"http://3{n:03}", b"")
            )

    index = read_index(spark, str(tmp_path))
    assert to_sorted_tuples(read_records(index), "url") == [
        (f"http://{n:04}",) for n in range(3_020)
    ]
    partition_ids_df = index.filter("member LIKE '%unlisted%'").selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids_df.distinct().count() > 1


def test_rejects_deflated_warc_member(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "bad.zip", "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("data.warc", make_warc_record("http://a", b"first"))
    with pytest.raises(Exception, match="bad.zip is not a readable package"):
        read_index(spark, str(tmp_path)).count()


def test_written_package_is_valid_zip_and_supports_random_access(spark, tmp_path):
    pages = [(n, f"https://www.example.org/{n}", f"<p>{n}</p>") for n in range(9)]
    assert (
        write_packages(
            create_local_df(spark, pages, PAGE_SCHEMA).coalesce(1), str(tmp_path)
        )
        == 9
    )
    (path,) = tmp_path.iterdir()
    with zipfile.ZipFile(path) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert resource["hash"].endswith(
                hashlib.sha256(package.read(resource["path"])).hexdigest()
            )
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1")
            == 9
        )

    index = read_index(spark, str(tmp_path))
    with path.open("r+b") as file:
        file.seek(index.filter("url LIKE '%/3'").first().offset + 20)
        file.write(b"damage")
    selected_df = read_records(
        with_conflicting_columns(index.filter("url LIKE '%/4'"), "payload")
    )
    assert to_sorted_tuples(selected_df, "status", "payload", "error") == [
        (200, b"<p>4</p>", None)
    ]
    assert read_records(index).filter("error IS NOT NULL").count() == 1
    with pytest.raises(FileExistsError):
        write_packages(create_local_df(spark, pages, PAGE_SCHEMA), str(tmp_path))


def test_payloads_below_size_threshold_are_not_written_as_revisits(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_packages(
        create_local_df(spark, pages, PAGE_SCHEMA), str(tmp_path), revisit_from_bytes=3
    )
    record_types = to_sorted_tuples(
        read_records(read_index(spark, str(tmp_path))), "record_type"
    )
    assert record_types == [("response",)] * 3 + [("revisit",)]


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    large_html = random.Random(0).randbytes(6_000_000).hex()
    cases = [
        (1, None, None, "response", None),
        (2, "", "", "revisit", 1),
        (-3, "http://a/x y\r\nWARC-Type: z", adversarial_html, "response", None),
        (4, "http://b", adversarial_html, "revisit", -3),
        (4, "http://b", adversarial_html, "revisit", -3),
        (None, "http://c", adversarial_html, "revisit", -3),
        (5, "http://d", large_html, "response", None),
        (6, "http://e", "same", "response", None),
        (6, "http://e", "same", "response", None),
        (7, "http://e", "same", "revisit", 6),
    ]
    pages = create_local_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    pages = with_conflicting_columns(pages, "payload", "shared")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, *get_payload_length_and_digest(html), *rest)
        for page_id, _, html, *rest in cases
    ]
    assert Counter(
        to_sorted_tuples(archive_round_trip(spark, str(tmp_path)))
    ) == Counter(expected)


def test_corpus_round_trip(spark, corpus):
    first_id_by_html, expected = {}, []
    for page in sorted(
        read_table_rows(corpus, "pages"), key=lambda page: page["page_id"]
    ):
        first_id = first_id_by_html.setdefault(page["html"] or "", page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (
                page["page_id"],
                *get_payload_length_and_digest(page["html"]),
                *record_fields,
            )
        )
    assert to_sorted_tuples(archive_round_trip(spark, corpus)) == expected
