"""Read and write WARC 1.1 records and archives that store each record in its own Zstandard frame.

An archive may start with a skippable frame containing the dictionary, raw or compressed, for all subsequent frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers in on-disk byte order: the dictionary frame's, and the suffix shared by all skippable frames.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGIC_SUFFIX = b"\x2a\x4d\x18"
EMPTY_SKIPPABLE_FRAME = b"\x50" + SKIPPABLE_MAGIC_SUFFIX + bytes(4)

MAX_DICTIONARY_BYTES = 32 << 20
MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_HEADER_TERMINATOR = b"\r\n\r\n"
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_NAME_PATTERN = re.compile(r"[!#-'*+.0-9A-Z^-z|~-]+")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 512
_TRAINING_RECORD_BYTES = 16 << 10
_RLE_BLOCK_TYPE = 1


class WarcFormatError(ValueError):
    """Raised when a record or archive is corrupt or does not conform to the format."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers set to None and adding the block digest and content length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def _check_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify a base32 or hex digest header. Digests using an algorithm that is uncommon in archives are skipped."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcFormatError(f"{header_name} does not match")


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcFormatError("no WARC version line")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not _HEADER_NAME_PATTERN.fullmatch(name):
            raise WarcFormatError("malformed header line")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcFormatError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcFormatError("malformed warc-date")
    return headers


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers, keyed by lower-case name, and its payload (the block without any HTTP headers).

    Raises `WarcFormatError` if the record is invalid.
    """
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    headers = _parse_headers(header_bytes)
    if not body.endswith(_HEADER_TERMINATOR):
        raise WarcFormatError("no blank line after the block")
    payload = block = body[: -len(_HEADER_TERMINATOR)]
    if (headers["content-length"].lstrip("0") or "0") != str(len(block)):
        raise WarcFormatError("content-length does not match")
    _check_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_HEADER_TERMINATOR)[2]
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        {"warc-truncated", "warc-segment-number"}
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress records into an archive, using a dictionary trained on the first records if there are enough of them."""
    samples = [
        record[:_TRAINING_RECORD_BYTES] for record in records[:_TRAINING_RECORDS]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("the archive ends inside a frame")
    return data


def _iter_frame_parts(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the header, blocks and checksum of the frame whose magic number was just read (RFC 8878, section 3.1.1)."""
    header_prefix = zstandard.FRAME_HEADER + _read_exact(stream, 1)
    yield header_prefix + _read_exact(
        stream, zstandard.frame_header_size(header_prefix) - len(header_prefix)
    )
    is_last = False
    while not is_last:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        yield block_header + _read_exact(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size
        )
    has_checksum = header_prefix[-1] & 4
    if has_checksum:
        yield _read_exact(stream, 4)


def _decode_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int | None
) -> bytes | WarcFormatError:
    """Return the decompressed frame or its decoding error. In both cases the stream advances to the end of the frame."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    frame_error = None
    for part in _iter_frame_parts(stream):
        if frame_error is None:
            try:
                content += decoder.decompress(part)
            except zstandard.ZstdError as error:
                frame_error = WarcFormatError(str(error))
            if max_bytes is not None and len(content) > max_bytes:
                frame_error = WarcFormatError(
                    f"the frame holds more than {max_bytes} bytes"
                )
    return frame_error or bytes(content)


def _load_dictionary(stream: BinaryIO, size: int) -> zstandard.ZstdDecompressor:
    if size > MAX_DICTIONARY_BYTES:
        raise WarcFormatError("the dictionary is too large")
    data = _read_exact(stream, size)
    if data.startswith(zstandard.FRAME_HEADER):
        data = (
            zstandard.ZstdDecompressor().stream_reader(data).read(MAX_DICTIONARY_BYTES)
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data))


def read_frames(
    stream: BinaryIO, max_record_bytes: int | None = None
) -> Iterator[tuple[int, bytes | WarcFormatError]]:
    """Yield the offset and content of each record's frame, keeping only one frame in memory at a time.

    If a frame cannot be decoded, an error is yielded in place of its content and reading continues. If the frame
    boundaries or the dictionary are unreadable, a final error is yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic == zstandard.FRAME_HEADER:
                yield offset, _decode_frame(stream, decompressor, max_record_bytes)
            elif magic[1:] == SKIPPABLE_MAGIC_SUFFIX:
                (size,) = struct.unpack("<I", _read_exact(stream, 4))
                if magic == DICTIONARY_MAGIC:
                    decompressor = _load_dictionary(stream, size)
                else:
                    for bytes_skipped in range(0, size, _DICTIONARY_BYTES):
                        _read_exact(
                            stream, min(_DICTIONARY_BYTES, size - bytes_skipped)
                        )
            else:
                raise WarcFormatError("no Zstandard frame starts here")
            offset = stream.tell()
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield offset, WarcFormatError(f"{error}; the rest of the archive is unreadable")
