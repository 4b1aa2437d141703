"""The WARC file format (ISO 28500): serialize records and recover the valid ones from a corrupt file."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import BinaryIO

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_START_BYTES = len(b"WARC/1.1\r\n")
_FIELD_PATTERN = re.compile(r"([A-Za-z0-9_-]+):[ \t]*(.*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 22
_PAGE_BYTES, _HELD_PAGES = 1 << 22, 3


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message names the failed check."""


@dataclass(frozen=True)
class Record:
    """A valid record and the byte range that it, or its gzip member, occupies. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range that contains no valid record, with the first validation check that it failed."""

    start: int
    end: int
    reason: str


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Null fields are omitted and line breaks are escaped."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines),
        ]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        match = _FIELD_PATTERN.fullmatch(line)
        # A duplicate required field means that a truncated header runs into the next one.
        if not match or (
            (name := match[1].lower()) in _REQUIRED_FIELDS and name in fields
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = match[2]
    if not fields.keys() >= _REQUIRED_FIELDS or not re.fullmatch(
        "[0-9]{1,18} *", fields["content-length"]
    ):
        raise CorruptRecordError("incomplete header")
    return fields


def _check_digest(expected_digest: str, block: bytes) -> None:
    algorithm, _, value = (
        expected_digest.strip().lower().replace("-", "").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("wrong block digest")


def _read_record(file: BinaryIO, start: int, size: int) -> Record:
    file.seek(start)
    header = file.read(_READ_BYTES)
    if not _VERSION_LINE.match(header):
        raise CorruptRecordError("no version line")
    while BLANK_LINE not in header:
        if len(header) >= _MAX_HEADER_BYTES or not (chunk := file.read(len(header))):
            raise CorruptRecordError("unterminated header")
        header += chunk
    header = header[: header.index(BLANK_LINE)]
    fields = _parse_fields(header)
    block_start = start + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise CorruptRecordError("truncated record")
    # Check the record terminator first, so that a corrupt length does not cause a huge read.
    file.seek(end - len(BLANK_LINE))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    file.seek(block_start)
    block = file.read(length)
    _check_digest(fields.get("warc-block-digest", ""), block)
    return Record(start, end, fields, block)


class _GzipMemberReader:
    """A seekable reader over one decompressed gzip member. ``end`` is the member's end offset in the archive.

    A member can contain a whole archive, so only a few pages are cached. The initial pass verifies the checksum and
    checkpoints the decompressor state at the start of every page, so any page can be decompressed again on demand.
    """

    def __init__(self, file: BinaryIO, start: int) -> None:
        self._file = file
        self._marks = []
        self._position = 0
        decompressor = zlib.decompressobj(wbits=31)
        self.size = 0
        self.end = start
        while not decompressor.eof:
            self._marks.append((decompressor.copy(), self.end))
            page, self.end = self._inflate_page(decompressor, self.end)
            self.size += len(page)
        self._pages = {len(self._marks) - 1: page}

    def _inflate_page(
        self, decompressor: zlib._Decompress, start: int
    ) -> tuple[bytes, int]:
        self._file.seek(start)
        page = io.BytesIO()
        while not decompressor.eof and page.tell() < _PAGE_BYTES:
            if not (data := self._file.read(_READ_BYTES)):
                raise CorruptRecordError("truncated gzip member")
            try:
                page.write(decompressor.decompress(data, _PAGE_BYTES - page.tell()))
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
        unconsumed = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        return page.getvalue(), self._file.tell() - len(unconsumed)

    def _page(self, page_index: int) -> bytes:
        if page_index not in self._pages:
            if len(self._pages) == _HELD_PAGES:
                del self._pages[next(iter(self._pages))]
            decompressor, start = self._marks[page_index]
            self._pages[page_index], _ = self._inflate_page(decompressor.copy(), start)
        return self._pages[page_index]

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (self.size if whence == io.SEEK_END else 0)
        return self._position

    def read(self, length: int) -> bytes:
        chunks = []
        end = min(self._position + length, self.size)
        while self._position < end:
            page_index, offset = divmod(self._position, _PAGE_BYTES)
            chunks.append(
                self._page(page_index)[offset : offset + end - self._position]
            )
            self._position += len(chunks[-1])
        return b"".join(chunks)


def _read_record_or_member(
    file: BinaryIO, start: int, size: int, members: bool
) -> tuple[Iterable[Record | CorruptRange], int]:
    """Read the plain record or gzip member at ``start``, and return its contents and end offset."""
    file.seek(start)
    if not members or file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _read_record(file, start, size)
        return [record], record.end
    member = _GzipMemberReader(file, start)
    items = recover_records(member, members=False)
    peeked = list(islice(items, 1))
    if peeked and isinstance(peeked[0], CorruptRange) and peeked[0].end == member.size:
        raise CorruptRecordError(peeked[0].reason)
    return (
        replace(item, start=start, end=member.end) for item in chain(peeked, items)
    ), member.end


def _find_next_start(file: BinaryIO, position: int, size: int) -> int:
    while position < size:
        file.seek(position)
        if match := _RECORD_START_PATTERN.search(file.read(_READ_BYTES + _START_BYTES)):
            return position + match.start()
        position += _READ_BYTES
    return size


def recover_records(
    file: BinaryIO, members: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield every valid record of a seekable file and the corrupt ranges between them, in file order.

    A record is valid if its gzip checksum, version line, header, length and block digest all pass validation. After a
    failure, each subsequent gzip signature or version line is tried until one passes. Records are streamed one at a
    time, even from an archive that was compressed as a whole. If a member fails its checksum, all its records are lost.
    """
    size = file.seek(0, io.SEEK_END)
    position = 0
    corrupt_range = None
    while position < size:
        try:
            items, end = _read_record_or_member(file, position, size, members)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(position, size, str(error))
            position = _find_next_start(file, position + 1, size)
        else:
            if corrupt_range:
                yield replace(corrupt_range, end=position)
            yield from items
            position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range
