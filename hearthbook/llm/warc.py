"""Read and write Zstandard-compressed web archives (WARC), in the format defined by `warc_format`."""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    raise_error,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from hearthbook.llm.batches import batch_by_weight, map_rows
from hearthbook.llm.tables import coalesce_to_empty
from hearthbook.llm.warc_format import (
    EMPTY_SKIPPABLE_FRAME,
    WarcFormatError,
    compress_archive,
    format_record,
    parse_record,
    read_frames,
    sha1_base32,
)
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, scratch_scope

RESPONSE = "response"
REVISIT = "revisit"
# Approximate uncompressed size of each output archive.
ARCHIVE_BYTES = 32 << 20

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = "archive string, offset bigint, headers map<string, string>, payload binary, error string"


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, payload, original). `original` is the page a revisit refers to, or null for a response."""
    payload = coalesce_to_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", unhex(sha2("payload", 256)))
    digest_groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_counts = digest_groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    duplicate_digests = materialize(
        digest_counts.filter(col("copies") > 1).drop("copies")
    )
    original = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )
    return join_lookup(captures, duplicate_digests, ["digest"]).select(
        "page_id", "url", "payload", original.alias("original")
    )


def _make_record_id(page: dict, digest: str, date: str) -> str:
    name = f"{date} {digest} {page['page_id']} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) if page["url"] else "about:blank"


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


@scratch_scope()
def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per (page_id, url, html) row to archives in a new directory.

    Pages with identical html of at least `min_revisit_bytes` are deduplicated: the one with the largest id is stored
    as a response and the others as revisits of it. Null html is treated as empty, a null id sorts lowest, and rows that
    share the largest id are all responses. URLs are percent-encoded, and a missing one becomes `about:blank`. A naive
    `captured_at` is treated as UTC. A page of any size is one record, and an empty input produces no records.

    The archives are written with Spark's text writer, which makes retries and commits safe on any file system. It names
    them `part-*.txt` and appends a line separator to each, so the separator is set to an empty skippable frame.
    """
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_bytes = ARCHIVE_BYTES

    def build_archives(rows: Iterator[dict]) -> Iterator[dict]:
        for records in batch_by_weight(
            (_format_page_record(page, date) for page in rows), len, archive_bytes
        ):
            yield {"archive": compress_archive(records)}

    captures = _mark_duplicate_payloads(pages, min_revisit_bytes)
    archives = map_rows(
        captures,
        build_archives,
        "archive binary",
        weigh=lambda row: len(row["archive"]),
    )
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode())


def _open(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        file["archive"].replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size=1 << 20)


def _parse_record_columns(frame: bytes | WarcFormatError) -> dict:
    if isinstance(frame, WarcFormatError):
        return {"error": str(frame)}
    try:
        headers, payload = parse_record(frame)
    except WarcFormatError as error:
        return {"error": str(error)}
    return {"headers": headers, "payload": payload}


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int | None = None,
    stream_with_arrow: bool = False,
) -> DataFrame:
    """Read the archives at a path or glob into one row per record: `archive`, `offset`, `headers`, `payload`, `error`.

    Header names are lower-cased. Frame checksums, the version line, mandatory headers, the block length and the
    declared digests are validated. An invalid record produces a row with only `archive`, `offset` and `error`, and does
    not affect the others. Record size is unlimited unless `max_record_bytes` is set to guard against untrusted
    archives. An empty file has no records.

    By default Spark loads each archive whole in one task, from any file system. With `stream_with_arrow` the task holds
    one record at a time, which supports archives over Spark's 2 GB limit but needs a file system that pyarrow can open.
    """

    def read_records(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with _open(file) as stream:
                for offset, frame in read_frames(stream, max_record_bytes):
                    yield {
                        "archive": file["archive"],
                        "offset": offset,
                        **_parse_record_columns(frame),
                    }

    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    archive = col("_metadata.file_path").alias("archive")
    files = (
        binary_files.select(archive)
        if stream_with_arrow
        else binary_files.select(archive, "content")
    )
    return map_rows(
        files,
        read_records,
        _RECORD_SCHEMA,
        weigh=lambda record: len(record.get("payload", b"")),
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row per response and revisit in the output of `read_archives`. Any record error fails the job.

    Each row has `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `url`. A revisit takes `refers_to`
    (a page id) and `payload_bytes` from its original response; both are null if that response is not in `records`.
    """
    headers = col("headers")
    error_message = format_string("%s at offset %d of %s", "error", "offset", "archive")
    record_type = when(col("error").isNotNull(), raise_error(error_message)).otherwise(
        headers["warc-type"]
    )
    entries = records.select(
        record_type.alias("record_type"),
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    entries = materialize(entries)
    responses, revisits = (
        entries.filter(col("record_type") == kind) for kind in (RESPONSE, REVISIT)
    )
    originals = responses.groupBy("response_id").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved_revisits = join_lookup(
        revisits.drop("payload_bytes"), originals, ["response_id"]
    )
    captures = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
