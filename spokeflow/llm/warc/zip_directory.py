"""List and read the members of a ZIP file using a few range reads."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP structure; unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<4s6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4s28xQQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """An entry of the central directory."""

    name: str
    method: int
    packed_size: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Read the central directory. Raises ValueError for a truncated, encrypted or non-ZIP file."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        fields = _unpack_struct(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            packed_size,
            unpacked_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("the package is encrypted")
        pos += _struct_size(_DIRECTORY_ENTRY) + name_size
        name = directory[pos - name_size : pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        _, packed_size, header_offset = _apply_zip64_extra(
            [unpacked_size, packed_size, header_offset],
            directory[pos : pos + extra_size],
        )
        members.append(ZipMember(name, method, packed_size, header_offset))
        pos += extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header = file.read_at(_struct_size(_LOCAL_HEADER), member.header_offset)
    return (
        member.header_offset + len(header) + sum(_unpack_struct(_LOCAL_HEADER, header))
    )


def content(file: pa.NativeFile, member: ZipMember, skip: int = 0) -> Iterator[bytes]:
    """Yield a stored or deflated member's data in chunks. Only stored members can `skip` bytes."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    inflate = zlib.decompressobj(-zlib.MAX_WBITS).decompress
    for offset in range(skip, member.packed_size, _READ_BYTES):
        chunk = file.read_at(
            min(_READ_BYTES, member.packed_size - offset), start + offset
        )
        yield chunk if member.method == STORED else inflate(chunk)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Read the central directory's entry count, size and offset from the EOCD record."""
    tail_size = min(
        file.size(),
        _struct_size(_ZIP64_LOCATOR) + _struct_size(_EOCD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(len(tail) - _struct_size(_EOCD) + 1, 0)
    # The signature may also appear in the comment; the real record and its comment end at EOF.
    while (pos := tail.rfind(_EOCD[0], 0, pos + len(_EOCD[0]) - 1)) >= 0:
        *directory_info, comment_size = _unpack_struct(_EOCD, tail, pos)
        if pos + _struct_size(_EOCD) + comment_size != len(tail):
            continue
        locator_pos = pos - _struct_size(_ZIP64_LOCATOR)
        if locator_pos < 0 or not tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
            return tuple(directory_info)
        (eocd_offset,) = _unpack_struct(_ZIP64_LOCATOR, tail, locator_pos)
        return _unpack_struct(
            _ZIP64_EOCD, file.read_at(_struct_size(_ZIP64_EOCD), eocd_offset)
        )
    raise ValueError("no end of a ZIP directory was found")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values with those in the ZIP64 extra field, which omits the others."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values


def _struct_size(structure: tuple[bytes, str]) -> int:
    return struct.calcsize(structure[1])


def _unpack_struct(
    structure: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = structure
    if not data.startswith(signature, offset) or offset + _struct_size(structure) > len(
        data
    ):
        raise ValueError(f"a ZIP structure {signature!r} is missing or cut short")
    return struct.unpack_from(layout, data, offset)[1:]
