"""Write pages as WARC transactions, read WARC records and assemble them into captures.

All I/O goes through Spark, so any Spark-supported storage works and task retries do not produce
duplicate files.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import attrgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactline.functions.columns import is_true, alias_columns, zero_if_null
from pactline.llm import warc_format
from pactline.llm.batches import map_rows, use_small_batches
from pactline.llm.tables import leaves_only_its_result
from pactline.operators.joins import with_group_aggregates
from pactline.sources.files import Folder
from pactline.sources.scratch import materialize, scratch_scope

_RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to array<string>, refers_to string, "
    "target_uri string, date string, first_line string, "
    "fields array<struct<name: string, value: string>>, "
    "payload binary, payload_bytes long, payload_digest string"
)
_CAPTURE_TYPES = ("response", "resource", "revisit")
# Standard WARC profile for revisit records that omit a payload stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SEPARATOR = "\nWARC/"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def write_archives(
    pages: DataFrame,
    output: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
    pages_per_file: int = 5000,
) -> None:
    """Write ``pages (page_id, url, html)`` to a new directory of ``.warc.gz`` files.

    Each page produces a request, a response and a metadata record holding its ``page-id``, as
    separate gzip members. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the lowest id stores the payload, and the others reference it through revisit records.
    Null html is treated as empty, a null or empty url becomes ``about:blank``, and null ids sort
    last. Duplicate input rows produce duplicate records.
    """
    html = F.coalesce("html", F.lit(""))
    page_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    keyed_pages = pages.select(
        "page_id",
        "url",
        *alias_columns(payload=html.cast("binary"), digest=F.unhex(F.sha2(html, 256))),
    ).withColumn("key", F.unhex(F.left(page_hash, F.lit(32))))
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    with scratch_scope():
        with_revisits = keyed_pages.join(
            materialize(_find_revisits(keyed_pages, min_revisit_bytes)), "key", "left"
        )
        members = map_rows(
            with_revisits.drop("digest"),
            partial(_serialize_pages, date),
            "value binary",
        )
        # The text writer copies bytes unchanged; its line separator restores each row's last byte.
        writer = members.select(F.col("value").cast("string")).write
        writer.option("maxRecordsPerFile", pages_per_file).text(
            output, "none", lineSep="\0"
        )
    Folder(pages.sparkSession, output).change_suffix(".txt", ".warc.gz")


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the uncompressed or gzipped archives at ``path``, returning one row per record.

    ``fields`` holds the HTTP headers, or the content of a metadata record. ``payload_bytes`` and
    ``payload_digest`` are computed from the stored payload, which is returned only if ``payloads``
    is true. ``.gz`` files are streamed record by record and can be any size, while an uncompressed
    file must fit in a task's memory. A corrupt file fails the job with an error naming the file.
    """
    use_small_batches(spark)
    file_path = F.col("_metadata.file_path")
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    # Gzip files are not splittable, so all chunks of a file reach one task, in order and unchanged.
    streamed = spark.read.text(path, lineSep=_RECORD_SEPARATOR).filter(is_gzipped)
    gzip_chunks = streamed.select(
        *alias_columns(path=file_path, content=F.col("value").cast("binary"))
    )
    plain_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzipped)
        .select("path", "content")
    )
    return map_rows(
        gzip_chunks.union(plain_files), partial(_parse_files, payloads), _RECORD_SCHEMA
    )


@leaves_only_its_result
def assemble_captures(records: DataFrame, *, records_per_row: int = 1000) -> DataFrame:
    """Group records into one nested row per capture: ``response``, ``requests`` and ``metadata``.

    ``response`` can also be a resource or a revisit. For a revisit, ``original`` holds the
    referenced response and metadata, if present. Records are joined on ``WARC-Concurrent-To`` in
    either direction, over up to two hops and across files. A record linked to several captures is
    assigned to the nearest, with ties broken by lowest id.

    An unmatched record becomes its own capture with no response. Records are deduplicated, and
    ``copies`` counts the occurrences of the response. Records without an id and ``warcinfo``
    headers are dropped. If a capture has more than ``records_per_row`` related records, they are
    split across multiple rows, numbered by ``part``.
    """
    is_header = is_true(F.col("type") == "warcinfo")
    valid_records = records.filter(F.col("record_id").isNotNull() & ~is_header)
    records = materialize(
        valid_records.select(StructType.fromDDL(_RECORD_SCHEMA).names)
    )
    is_capture = is_true(F.col("type").isin(*_CAPTURE_TYPES))
    is_request = F.col("type") == "request"
    capture_links = _link_records_to_captures(records, is_capture)
    num_parts = F.ceil(F.count("*") / records_per_row)
    links_with_parts = with_group_aggregates(
        capture_links, ["capture_id"], parts=num_parts
    )
    related_records = records.filter(~is_capture).join(
        links_with_parts, "record_id", "left"
    )
    all_records = related_records.unionByName(
        records.filter(is_capture), allowMissingColumns=True
    )

    def collect_records(condition: Column) -> Column:
        record = F.struct(*records.columns)
        return F.sort_array(F.collect_set(F.when(condition, record)))

    group_keys = alias_columns(
        capture_id=F.coalesce("capture_id", "record_id"),
        part=zero_if_null(F.pmod(F.xxhash64("record_id"), "parts")),
    )
    aggregates = alias_columns(
        response=F.get(collect_records(is_capture), 0),
        requests=collect_records(is_request),
        metadata=collect_records(~is_capture & ~is_true(is_request)),
        copies=F.count_if(is_capture),
    )
    return _resolve_revisits(
        materialize(all_records.groupBy(*group_keys).agg(*aggregates))
    )


def metadata_field(metadata: str, name: str) -> Column:
    """Return the first value of field ``name`` (lowercase) in a column of metadata records."""
    matching = F.filter(
        F.flatten(f"{metadata}.fields"), lambda field: field["name"] == name
    )
    return F.get(matching, 0)["value"]


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``key`` of each page with a duplicate payload to the key of its ``original``."""
    large_pages = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(large_pages.select("page_id", "digest", "key"))
    original_key = F.min_by("key", F.struct(F.isnull("page_id"), "page_id", "key"))
    with_original = with_group_aggregates(digests, ["digest"], original=original_key)
    return (
        with_original.filter(F.col("key") != F.col("original"))
        .select("key", "original")
        .distinct()
    )


def _serialize_pages(date: str, pages: Iterator[tuple]) -> Iterator[tuple[bytes]]:
    for page in pages:
        members = b"".join(
            map(warc_format.gzip_member, _build_page_records(page, date))
        )
        # A gzip member ends with its uncompressed size, whose high byte is zero for a metadata
        # record. Drop that byte; the writer adds it back as the line separator.
        yield (members[:-1],)


def _build_page_records(page: tuple, date: str) -> Iterator[bytes]:
    uri = quote(page.url or "about:blank", _URI_SAFE_CHARACTERS)
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        *extra_headers: tuple,
    ) -> bytes:
        record_headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", _record_id(page.key, index)),
        ]
        common_headers = [
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("Content-Type", content_type),
        ]
        return warc_format.format_record(
            [*record_headers, *common_headers, *extra_headers], block
        )

    concurrent_to = ("WARC-Concurrent-To", _record_id(page.key, 0))
    request = warc_format.format_message(f"GET /{path} HTTP/1.1", [("Host", host)], b"")
    yield build_record(
        1, "request", "application/http; msgtype=request", request, concurrent_to
    )

    record_type, body = "response", page.payload
    headers = [("WARC-Payload-Digest", f"sha1:{warc_format.sha1_base32(body)}")]
    fields = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(body)),
    ]
    if page.original:
        record_type, body = "revisit", b""
        headers.append(("WARC-Refers-To", _record_id(page.original, 0)))
        headers.append(("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE))
    response = warc_format.format_message("HTTP/1.1 200 OK", fields, body)
    yield build_record(
        0, record_type, "application/http; msgtype=response", response, *headers
    )

    metadata = warc_format.format_fields([("page-id", page.page_id)])
    yield build_record(
        2, "metadata", "application/warc-fields", metadata, concurrent_to
    )


def _record_id(key: bytes, index: int) -> str:
    return f"<{uuid.UUID(int=int.from_bytes(key, 'big') ^ index, version=4).urn}>"


def _parse_files(payloads: bool, pieces: Iterator[tuple]) -> Iterator[tuple]:
    separator = _RECORD_SEPARATOR.encode()
    for path, file_rows in groupby(pieces, attrgetter("path")):
        # Payloads can contain the separator, so only Content-Length determines record boundaries.
        chunks = (
            separator + content if i else content
            for i, (_, content) in enumerate(file_rows)
        )
        try:
            for headers, block in warc_format.parse_records(chunks):
                yield _record_to_row(headers, block, payloads)
        except ValueError as error:
            raise ValueError(f"{path} is not a sound WARC file: {error}") from error


def _record_to_row(headers: warc_format.Fields, block: bytes, payloads: bool) -> tuple:
    get_header = dict(headers).get
    first_line, fields, payload = warc_format.parse_block(
        get_header("content-type", ""), block
    )
    return (
        get_header("warc-record-id"),
        get_header("warc-type"),
        [value for name, value in headers if name == "warc-concurrent-to"],
        get_header("warc-refers-to"),
        get_header("warc-target-uri"),
        get_header("warc-date"),
        first_line,
        fields,
        payload if payloads else None,
        len(payload),
        warc_format.sha1_base32(payload),
    )


def _link_records_to_captures(records: DataFrame, is_capture: Column) -> DataFrame:
    """Return the ``capture_id`` of each record that is one or two hops from a capture."""
    directed_links = records.select(
        "record_id", F.explode("concurrent_to").alias("via")
    )
    links = directed_links.union(directed_links.select("via", "record_id"))
    captures = records.filter(is_capture).select(F.col("record_id").alias("via"))
    links_by_record = links.join(captures, "via", "left_semi").groupBy("record_id")
    direct = materialize(links_by_record.agg(F.min("via").alias("capture_id")))
    assigned_ids = direct.select("record_id").union(captures)
    unassigned_links = links.join(assigned_ids, "record_id", "left_anti")
    indirect = unassigned_links.join(
        direct.withColumnRenamed("record_id", "via"), "via"
    ).groupBy("record_id")
    return direct.union(
        materialize(indirect.agg(F.min("capture_id").alias("capture_id")))
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    is_revisit = is_true(F.col("response.type") == "revisit")
    originals = captures.filter(F.col("response").isNotNull() & ~is_revisit).select(
        *alias_columns(
            refers_to="capture_id", original=F.struct("response", "metadata")
        )
    )
    revisits = captures.filter(is_revisit).withColumn(
        "refers_to", F.col("response.refers_to")
    )
    resolved = revisits.join(originals, "refers_to", "left").drop("refers_to")
    return resolved.unionByName(captures.filter(~is_revisit), allowMissingColumns=True)
