"""Encoding and parsing of Zstandard-compressed web archives (WARC 1.1, ``.warc.zst``).

A file may start with a skippable frame containing a compression dictionary. Each record is a
separate frame, so it can be decompressed given only its offset.
"""

from __future__ import annotations

import base64
import hashlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence

import zstandard

MAX_RECORD_BYTES = 1 << 30

# Magic numbers for a Zstandard frame and for the skippable dictionary frame.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
# An empty skippable frame, which all readers ignore.
EMPTY_FRAME = (0x184D2A50).to_bytes(8, "little")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 112 * 1024
_READ_BYTES = 4 * 1024


class InvalidRecordError(ValueError):
    """Raised when a frame or record is malformed."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    if len(header_bytes) + len(block) + 2 * len(_BLANK_LINE) > MAX_RECORD_BYTES:
        raise InvalidRecordError(
            f"record {headers['WARC-Record-ID']} is too large to be read back"
        )
    return b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the file header and record compressor.

    Falls back to an empty header and no dictionary if the samples are too few or too small.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=200, d=8, steps=1
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    file_header = (
        _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    )
    return file_header, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def _parse_headers(lines: Sequence[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip()
        else:
            raise InvalidRecordError("a header line has no colon")
    return fields


def _length(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


def _verify_digest(expected: str | None, content: bytes, label: str) -> None:
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if value not in (digest.hex(), base32_digest, base32_digest.rstrip("=")):
            raise InvalidRecordError(f"the {label} digest is wrong")


def _parse_http_content_length(header_bytes: bytes) -> int | None:
    length_lines = [
        line
        for line in header_bytes.split(b"\r\n")
        if line.lower().startswith(b"content-length:")
    ]
    return _length(_parse_headers(length_lines).get("content-length", ""))


def parse_record(data: bytes) -> dict:
    """Parse and validate a WARC record. ``data`` must contain exactly one record."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = header_bytes.split(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        raise InvalidRecordError("the version line is missing")
    headers = _parse_headers(lines)
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise InvalidRecordError(f"the header {missing[0]} is missing")
    length = _length(headers["content-length"])
    if length is None or body[length:] != _BLANK_LINE:
        raise InvalidRecordError("the content length is wrong")
    payload, http_headers = body[:length], b""
    _verify_digest(headers.get("warc-block-digest"), payload, "block")
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and "warc-truncated" not in headers:
        _verify_digest(headers.get("warc-payload-digest"), payload, "payload")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_http_content_length(http_headers) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


class _PartBuffer:
    """Reads a file in chunks, buffering the current frame to allow backtracking on errors."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._unread = filter(None, chunks)
        self._returned: deque[bytes] = deque()
        self._held: list[bytes] = []
        self.offset = 0

    def take(self) -> bytes:
        """Return the next chunk, or empty bytes at end of file."""
        if chunk := (
            self._returned.popleft() if self._returned else next(self._unread, b"")
        ):
            self._held.append(chunk)
        return chunk

    def end_frame(self, unused_bytes: int) -> None:
        """Finish the current frame and push back the trailing ``unused_bytes`` of its last chunk."""
        if unused_bytes:
            self._returned.appendleft(self._held[-1][-unused_bytes:])
        self.offset += sum(map(len, self._held)) - unused_bytes
        self._held = []

    def give_up_frame(self) -> None:
        """Abort the current frame and resume at its second chunk, which may start another frame."""
        self._returned.extendleft(reversed(self._held[1:]))
        self.offset += len(self._held[0])
        self._held = []


def _decompress_frame(
    chunk: bytes, buffer: _PartBuffer, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame starting at ``chunk``; return its content and the unused byte count."""
    frame = decompressor.decompressobj()
    content = bytearray()
    while chunk:
        for start in range(0, len(chunk), _READ_BYTES):
            content += frame.decompress(chunk[start : start + _READ_BYTES])
            if len(content) > MAX_RECORD_BYTES:
                raise InvalidRecordError("the record is too large for a row")
            if frame.eof:
                return bytes(content), len(frame.unused_data) + len(
                    chunk[start + _READ_BYTES :]
                )
        chunk = buffer.take()
    raise InvalidRecordError("the file ends inside a frame")


def _read_skippable_frame(chunk: bytes, buffer: _PartBuffer) -> tuple[bytes, int]:
    """Read a skippable frame; return its content and the unused byte count."""
    data = bytearray(chunk[8:])
    size = int.from_bytes(chunk[4:8], "little")
    while len(data) < size <= MAX_RECORD_BYTES and (next_chunk := buffer.take()):
        data += next_chunk
    if len(chunk) < 8 or len(data) < size:
        raise InvalidRecordError("the length of a skippable frame is wrong")
    return bytes(data[:size]), len(data) - size


def _is_skippable(chunk: bytes) -> bool:
    return (
        chunk[1:4] == _DICTIONARY_FRAME_MAGIC[1:]
        and chunk[0] >> 4 == _DICTIONARY_FRAME_MAGIC[0] >> 4
    )


def _make_dictionary_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def read_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield each record in a file with its ``offset``, or the ``error`` found at that offset.

    The file must be split into chunks before every ``FRAME_MAGIC``. That byte sequence can also
    occur inside a frame, in which case the frame spans several chunks. After a corrupt frame,
    reading resumes at the next one.
    """
    buffer = _PartBuffer(chunks)
    decompressor = zstandard.ZstdDecompressor()
    while chunk := buffer.take():
        offset = buffer.offset
        skippable = _is_skippable(chunk)
        try:
            content, unused_bytes = (
                _read_skippable_frame(chunk, buffer)
                if skippable
                else _decompress_frame(chunk, buffer, decompressor)
            )
            if offset == 0 and chunk.startswith(_DICTIONARY_FRAME_MAGIC):
                decompressor = _make_dictionary_decompressor(content)
        except (InvalidRecordError, zstandard.ZstdError) as error:
            buffer.give_up_frame()
            yield {"offset": offset, "error": str(error)}
            continue
        buffer.end_frame(unused_bytes)
        if not skippable:
            try:
                yield {"offset": offset, **parse_record(content)}
            except InvalidRecordError as error:
                yield {"offset": offset, "error": str(error)}
