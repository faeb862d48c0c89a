"""Tests for WARC round trips and for assembling captures from hand-written records."""

import base64
import gzip
import hashlib
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from pactline.llm import queries
from pactline.llm.warc import (
    assemble_captures,
    metadata_field,
    read_records,
    write_archives,
)
from pactline.llm.warc_format import format_record
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import to_multiset
from tests.support.settings import session_with

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_ids: str
) -> bytes:
    concurrent_headers = [
        ("warc-concurrent-to", other_id) for other_id in concurrent_ids
    ]
    return format_record(
        [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            *concurrent_headers,
        ],
        b"\xff\x00",
    )


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    warc_like_html = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (9, "http://a.test/é x\r\nWARC-Type: no", warc_like_html),
        (2, None, warc_like_html),
        (3, "", None),
    ]
    pages += [
        (4, "u", ""),
        (5, "u", "x" * 20_000_000),
        (None, "u", warc_like_html),
        (6, "u", "six"),
    ]
    pages_df = with_clashing_columns(table(spark, [*pages, pages[-1]], PAGES_SCHEMA))
    write_archives(pages_df, f"{tmp_path}/out", pages_per_file=2)
    files = list(tmp_path.glob("out/*.warc.gz"))
    assert (
        sum(gzip.decompress(f.read_bytes()).count(b"\r\nWARC-Type: ") for f in files)
        == 24
    )

    captures_df = assemble_captures(read_records(spark, f"{tmp_path}/out"))
    page_id_cols = [
        metadata_field(c, "page-id").cast("long")
        for c in ("metadata", "original.metadata")
    ]
    captures_by_id = {
        row[0]: row for row in captures_df.select(*page_id_cols, "*").collect()
    }
    assert {
        page_id: row[1] for page_id, row in captures_by_id.items() if row.original
    } == {9: 2, None: 2, 4: 3}
    assert captures_df.count() == len(pages)
    for page_id, _, html in pages:
        assert (
            captures_by_id[page_id].original or captures_by_id[page_id]
        ).response.payload == (html or "").encode()
        assert captures_by_id[page_id].response.type == (
            "revisit" if captures_by_id[page_id].original else "response"
        )
        assert captures_by_id[page_id].requests[0].first_line.startswith("GET /")


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(n, "u", "ab" if n < 3 else "abc") for n in range(6)], PAGES_SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    type_counts = to_multiset(read_records(spark, f"{tmp_path}/out").select("type"))
    assert (type_counts["response",], type_counts["revisit",]) == (4, 2)


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "ask-a"),
        make_warc_record("resource", "b"),
    ]
    gzip_records = [
        make_warc_record("request", "ask-a"),
        make_warc_record("metadata", "about-ask", "ask-a"),
    ] * 2
    gzip_records += [
        make_warc_record("metadata", "both", "b", "a"),
        make_warc_record("request", "lost", "gone"),
    ]
    gzip_records += [
        make_warc_record("request", None),
        *(make_warc_record("metadata", f"m{n}", "b") for n in range(90)),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records_df = read_records(spark, str(tmp_path))
    captures_df = assemble_captures(
        records_df.withColumn("capture_id", records_df.date), records_per_row=30
    )
    actual = [
        (
            row.capture_id,
            bool(row.response),
            *(r.record_id for r in row.requests + row.metadata),
        )
        for row in captures_df.collect()
    ]
    split_capture_rows = [row for row in actual if row[0] == "b"]
    assert {*actual} - {*split_capture_rows} == {
        ("a", True, "ask-a", "about-ask", "both"),
        ("lost", 0, "lost"),
    }
    assert sorted(row[1] for row in split_capture_rows) == [False, False, True]
    assert sum(len(row) - 2 for row in split_capture_rows) == 90


def test_corrupt_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record("response", "a")[:-5])
    with pytest.raises(PythonException, match="cut.warc is not a sound WARC file"):
        read_records(spark, str(tmp_path)).collect()


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        (gzip.compress(make_warc_record("response", "a")) * 2)[:-12]
    )
    with pytest.raises(Py4JJavaError, match="cut.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


def test_gzip_file_larger_than_split_size_is_read_losslessly(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic payloads with invalid UTF-8 and many sequences that resemble the start of a record.
    fragments = [
        b"\r\n\r\nWARC/1.1\r\n",
        b"\nWARC/",
        b"\nWAR",
        b"\n",
        b"\xff\xfe",
        b"\xef\xbb\xbf",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(2000)
    ]
    records = [
        format_record([("WARC-Record-ID", n)], body) for n, body in enumerate(payloads)
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "4k"})
    actual = (
        read_records(session, str(tmp_path)).select("record_id", "payload").collect()
    )
    assert sorted((int(n), body) for n, body in actual) == sorted(
        [*enumerate(payloads)] * 2
    )


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert assemble_captures(read_records(spark, f"{tmp_path}/out")).collect() == []


def test_archived_pages_preserves_duplicate_rows(spark, tmp_path):
    pages = [*[(1, "u", "same")] * 3, *[(2, "u", "same")] * 2, (2, "v", "other")]
    table(spark, pages, PAGES_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    archived_df = queries.archived_pages(spark, str(tmp_path))
    expected = (
        [(1, "response", None)] * 3 + [(2, "revisit", 1)] * 2 + [(2, "response", None)]
    )
    assert to_multiset(
        archived_df.select("page_id", "record_type", "refers_to")
    ) == to_multiset(expected)
    assert {row.n_requests for row in archived_df.collect()} == {1}


def test_sample_pages_match_python_reference(spark, sample):
    first_id_by_payload, expected = {}, []
    for page in sorted(queries.read_table(spark, sample, "pages").collect()):
        payload = page.html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page.page_id,
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
                1,
            )
        )
        first_id_by_payload.setdefault(payload, page.page_id)
    assert to_multiset(queries.archived_pages(spark, sample)) == to_multiset(expected)
