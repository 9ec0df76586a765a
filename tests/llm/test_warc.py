"""The pages are synthetic, and the corrupt archives are malformed on purpose."""

import base64
import io
import random
import struct
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from hearthbook.llm import warc
from hearthbook.llm.queries import archive_pages
from hearthbook.llm.warc import index_captures, read_archives, write_archives
from hearthbook.llm.warc_format import WarcFormatError, parse_record, read_frames
from hearthbook.toolkit.frames import create_local_df
from tests.llm.texts import ODD_TEXTS
from tests.support import assert_same_rows, collect_rows, read_table_rows

NOON = datetime(2026, 1, 2, 12)
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-01-02T12:00:00Z\r\n"
    b"Note: folded\r\n\tline\r\nWARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"content-length: 5\r\n\r\nhello\r\n\r\n"
)


def pages(spark, rows):
    schema = "page_id bigint, url string, html string, payload string, digest string"
    return create_local_df(
        spark, [(*row, "clash", "clash") for row in rows], schema
    ).repartition(3)


def make_capture(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        base64.b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
    )


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def compress_frame(record=RECORD, dictionary=None):
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        record
    )


def read_frame_contents(archive, max_bytes=10**6):
    return [content for _, content in read_frames(io.BytesIO(archive), max_bytes)]


def test_parses_record_from_third_party_writer():
    headers, payload = parse_record(RECORD)
    assert (headers["warc-type"], headers["note"], payload) == (
        "resource",
        "folded line",
        b"hello",
    )


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"length: 5", b"length: 4", "content-length"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"WARC-Type: resource\r\n", b"", "missing warc-type"),
        (b"Note:", b"No te:", "header line"),
        (b"2026-01-02T", b"Friday ", "warc-date"),
        (b"hello\r\n", b"hello", "blank line"),
    ],
)
def test_rejects_invalid_records(old, new, reason):
    with pytest.raises(WarcFormatError, match=reason):
        parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_leading_dictionary_and_ignores_other_skippable_frames(pack):
    dict_compressed_frame = compress_frame(
        dictionary=zstandard.ZstdCompressionDict(RECORD)
    )
    assert (
        read_frame_contents(
            make_skippable_frame(13, pack(RECORD))
            + dict_compressed_frame
            + make_skippable_frame(1, bytes(200_000))
            + dict_compressed_frame
        )
        == [RECORD] * 2
    )
    assert isinstance(read_frame_contents(dict_compressed_frame)[0], WarcFormatError)


def test_corrupt_or_oversized_frame_does_not_affect_other_records():
    large_record = bytes(400_000) + random.Random(1).randbytes(400_000)
    archive = (
        compress_frame()[:-1]
        + b"?"
        + compress_frame(bytes(10**7))
        + compress_frame(large_record)
        + compress_frame()
        + compress_frame()[:-9]
    )
    contents = read_frame_contents(archive)
    assert [type(content) for content in contents] == [
        WarcFormatError,
        WarcFormatError,
        bytes,
        bytes,
        WarcFormatError,
    ]
    assert contents[2:4] == [large_record, RECORD] and "ends inside" in str(contents[4])


def test_sample_data_round_trips_through_standard_zstandard_files(
    spark, sample_dir, out
):
    rows = read_table_rows(sample_dir, "pages")
    assert_same_rows(
        archive_pages(spark, sample_dir, out).drop("url"),
        [make_capture(page_id, html) for page_id, _, html in rows],
    )
    (archive,) = [path.read_bytes() for path in Path(out).rglob("part-*")]
    magic, size = struct.unpack("<II", archive[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(archive, read_across_frames=True)
        .read()
    )
    assert magic == 0x184D2A5D and decompressed.count(b"WARC/1.1\r\n") == len(rows)
    assert archive_pages(spark, sample_dir, out).count() == len(rows)


def test_duplicate_payloads_become_revisits_of_largest_id_across_archives(
    spark, out, monkeypatch
):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5_000)
    duplicates = [
        (page_id, f"http://a.test/{page_id}", "WARC/1.1\r\n\r\ncopy")
        for page_id in range(100, 160)
    ]
    edge_cases = [
        (page_id, "http://a.test/é x\r\nWARC-Type: forged", text)
        for page_id, text in enumerate(ODD_TEXTS)
    ]
    write_archives(
        pages(spark, [*duplicates, duplicates[-1], *edge_cases, (None, None, "one")]),
        out,
        NOON,
    )
    expected = [
        make_capture(page_id, html, 159 if page_id < 159 else None)
        for page_id, _, html in [*duplicates, duplicates[-1]]
    ]
    expected += [
        make_capture(page_id, html, 1 if html is None else None)
        for page_id, _, html in edge_cases
    ] + [make_capture(None, "one", 3)]
    assert_same_rows(index_captures(read_archives(spark, out)).drop("url"), expected)
    assert len(list(Path(out).glob("part-*"))) > 5


def test_payloads_below_size_threshold_are_not_deduplicated(spark, out):
    write_archives(
        pages(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")]),
        out,
        NOON,
        3,
    )
    assert dict(
        collect_rows(index_captures(read_archives(spark, out)), "page_id", "refers_to")
    ) == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_streamed_archives_report_error_offsets_and_fail_indexing(spark, tmp_path):
    (tmp_path / "a b.warc.zst").write_bytes(
        compress_frame() + compress_frame(RECORD * 2)
    )
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_archives(spark, str(tmp_path), stream_with_arrow=True)
    expected = [
        (0, b"hello", None),
        (len(compress_frame()), None, "content-length does not match"),
    ]
    assert_same_rows(records_df.select("offset", "payload", "error"), expected)
    with pytest.raises(Exception, match="content-length does not match at offset"):
        index_captures(records_df)


def test_reads_large_archive_from_filesystem_accessible_only_to_spark(
    spark, tmp_path, remote_path
):
    (tmp_path / "large.warc.zst").write_bytes(
        compress_frame() + make_skippable_frame(1, bytes(70 << 20)) + compress_frame()
    )
    assert (
        collect_rows(read_archives(spark, remote_path), "payload") == [(b"hello",)] * 2
    )


def test_record_size_is_unlimited_by_default():
    ((_, content),) = read_frames(io.BytesIO(compress_frame(bytes(260 << 20))))
    assert len(content) == 260 << 20


def test_empty_table_produces_no_records(spark, out):
    write_archives(pages(spark, []), out, NOON)
    assert index_captures(read_archives(spark, out)).isEmpty()
