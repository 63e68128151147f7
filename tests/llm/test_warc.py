"""Test lossless WARC round trips and detection of simulated corruption."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from matinee.llm import warc
from matinee.llm.kernels import archives
from matinee.llm.tables import SCHEMAS
from tests.compare import rows
from tests.llm import corpus

DATE = "2024-01-01T00:00:00Z"


def make_record(payload: bytes, page_id: int = 1) -> bytes:
    return archives.encode_record(page_id, "http://example.org/", payload, None, DATE)


def read(archive: bytes) -> list[dict]:
    return list(archives.read_records(io.BytesIO(archive)))


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new, 1))


@pytest.mark.parametrize("read_bytes", [7, 2**14])
def test_records_are_framed_by_length_regardless_of_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(archives, "READ_BYTES", read_bytes)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        make_record(b"nested"),
        random.Random(0).randbytes(50_000),
    ]
    payloads.append(b"a" * 3 * archives.MAX_HEADER_BYTES)
    members = list(map(make_record, payloads))
    records = read(b"".join(members))
    assert [record["payload"] for record in records] == payloads and not any(
        "fault" in record for record in records
    )
    assert [record["offset"] for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_reads_record_from_third_party_writer():
    digest = hashlib.sha256(b"notes").hexdigest().encode()
    header = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Block-Digest:\r\n SHA-256:%s\r\ncontent-length: 5"
        % digest
    )
    (record,) = read(gzip.compress(header + b"\r\n\r\nnotes\r\n\r\n"))
    assert (record["record_type"], record["payload"], record.get("fault")) == (
        "resource",
        b"notes",
        None,
    )


@pytest.mark.parametrize(
    "damaged, fault, reads_on",
    [
        (
            replace_in_gzip_member(make_record(b"hello"), b"hello", b"jello"),
            "block does not match",
            True,
        ),
        (
            replace_in_gzip_member(
                make_record(b"hello"), b"load-Digest: sha1:", b"load-Digest: sha1:A"
            ),
            "payload does not match",
            True,
        ),
        (
            replace_in_gzip_member(make_record(b"hello"), b"hello", b"hell"),
            "Content-Length says",
            False,
        ),
        (
            replace_in_gzip_member(
                make_record(b"hello"), b"hello", b"hello\r\n\r\nmore"
            ),
            "Content-Length says",
            False,
        ),
        (
            replace_in_gzip_member(
                make_record(b"hello"), b"Content-Length: ", b"Content-Length: -"
            ),
            "no Content-Length",
            False,
        ),
        (gzip.compress(b"<html>\r\n\r\n"), "no WARC header", False),
        (make_record(b"hello")[:-8] + bytes(8), "incorrect data check", False),
    ],
    ids=["block", "payload", "short", "long", "length", "header", "checksum"],
)
def test_reports_corrupt_records(damaged, fault, reads_on):
    first, corrupt, *rest = read(
        make_record(b"before") + damaged + make_record(b"after")
    )
    assert (
        first["payload"] == b"before"
        and fault in corrupt["fault"]
        and bool(rest) == reads_on
    )


@pytest.mark.parametrize("whole_files", [False, True])
def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path, whole_files):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_record(b"whole") + make_record(b"cut")[:-20]
    )
    permissive_df = warc.read_warc(
        spark, str(tmp_path), strict=False, whole_files=whole_files
    )
    assert rows(permissive_df, "fault") == [(None,), ("the gzip member is cut short",)]
    with pytest.raises(Exception, match="cut.warc.gz, byte"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_pages_round_trip_with_revisits_resolved(spark, table, tmp_path, either_plan):
    large_html = "é" * 500
    small_html = "s" * 999
    tied_html = "t" * 1000
    null_id_html = "u" * 1000
    pages = [
        (1, large_html, 9),
        (9, large_html, None),
        (None, large_html, 9),
        (2, small_html, None),
        (3, small_html, None),
        (4, tied_html, 5),
    ]
    pages += [
        (5, tied_html, None),
        (5, tied_html, None),
        (None, null_id_html, None),
        (None, null_id_html, None),
    ]
    pages += [
        (100 + index, text, None) for index, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    urls = [None, "", "http://example.org/ä b\r\nWARC-Type: forged"]
    pages_df = table(
        [(page_id, urls[n % 3], html) for n, (page_id, html, _) in enumerate(pages)],
        SCHEMAS["pages"],
    )
    folder = tmp_path / "crawl 100% [a]"
    assert warc.write_warc(pages_df.withColumn("digest", F.lit(1)), str(folder)) == len(
        pages
    )
    resolved_df = warc.resolve_revisits(warc.read_warc(spark, str(folder)), "payload")
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, html, refers_to in pages
    ]
    assert sorted(
        rows(resolved_df, "page_id", "payload", "record_type", "refers_to"), key=repr
    ) == sorted(expected, key=repr)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("*.warc.gz")
    )
    assert decompressed.count(large_html.encode()) == 1 and decompressed.count(
        b"WARC/1.1\r\n"
    ) == len(pages)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(folder))


def test_empty_input_round_trips(spark, table, tmp_path):
    assert warc.write_warc(table([], SCHEMAS["pages"]), str(tmp_path / "none")) == 0
    assert (
        rows(
            warc.resolve_revisits(
                warc.read_warc(spark, str(tmp_path / "none")), "payload"
            )
        )
        == []
    )
