"""Writes synthetic registry hive files for round-trip tests; every file made here is fake."""

from __future__ import annotations

import struct
from datetime import datetime, timezone

BIG = 16344


def _ticks(ts: datetime | None) -> int:
    if ts is None:
        return 0
    delta = ts.astimezone(timezone.utc) - datetime(1601, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 10_000_000 + delta.microseconds * 10


def _name(text: str) -> tuple[bytes, bool]:
    try:
        return text.encode("ascii"), True
    except UnicodeEncodeError:
        return text.encode("utf-16-le"), False


class _Bins:
    def __init__(self):
        self.buf = bytearray(32)

    def cell(self, payload: bytes) -> int:
        offset = len(self.buf)
        size = (len(payload) + 4 + 7) // 8 * 8
        self.buf += struct.pack("<i", -size) + payload + bytes(size - 4 - len(payload))
        return offset


class _Key:
    def __init__(self, name):
        self.name, self.children, self.values, self.modified = name, {}, [], None


def _write_key(bins: _Bins, key: _Key) -> int:
    child_offsets = [(_write_key(bins, k), k.name) for k in sorted(key.children.values(), key=lambda k: k.name.upper())]
    value_offsets = []
    for name, kind, data in key.values:
        raw_name, ascii_name = _name("" if name == "(default)" else name)
        if len(data) <= 4:
            size, pointer = len(data) | 0x80000000, struct.unpack("<I", data.ljust(4, b"\x00"))[0]
        elif len(data) > BIG:
            segments = [bins.cell(data[i:i + BIG]) for i in range(0, len(data), BIG)]
            listing = bins.cell(struct.pack(f"<{len(segments)}I", *segments))
            size, pointer = len(data), bins.cell(b"db" + struct.pack("<HI", len(segments), listing))
        else:
            size, pointer = len(data), bins.cell(data)
        vk = b"vk" + struct.pack("<HIIIHH", len(raw_name), size, pointer, kind, 1 if ascii_name else 0, 0) + raw_name
        value_offsets.append(bins.cell(vk))
    subkeys = values = 0xFFFFFFFF
    if child_offsets:
        entries = b"".join(struct.pack("<I4s", o, n.encode("latin-1", "replace")[:4].ljust(4, b"\x00"))
                           for o, n in child_offsets)
        subkeys = bins.cell(b"lf" + struct.pack("<H", len(child_offsets)) + entries)
    if value_offsets:
        values = bins.cell(struct.pack(f"<{len(value_offsets)}I", *value_offsets))
    raw_name, ascii_name = _name(key.name)
    nk = (b"nk" + struct.pack("<HQIIIIIIIIIIIIIIIHH", 0x20 if ascii_name else 0, _ticks(key.modified), 0, 0,
                              len(child_offsets), 0, subkeys, 0xFFFFFFFF, len(value_offsets), values,
                              0xFFFFFFFF, 0xFFFFFFFF, 0, 0, 0, 0, 0, len(raw_name), 0) + raw_name)
    return bins.cell(nk)


def write_hive(rows, root_name: str = "ROOT") -> bytes:
    """A hive file from (key_path, key_modified, value_name, value_type, data) rows."""
    root = _Key(root_name)
    for key_path, modified, value_name, kind, data in rows:
        key = root
        for part in [p for p in key_path.split("\\") if p] if key_path else []:
            key = key.children.setdefault(part, _Key(part))
        if key.modified is None:
            key.modified = modified
        key.values.append((value_name, kind, bytes(data or b"")))
    bins = _Bins()
    root_offset = _write_key(bins, root)
    size = (len(bins.buf) + 4095) // 4096 * 4096
    bins.buf += bytes(size - len(bins.buf))
    bins.buf[0:12] = b"hbin" + struct.pack("<II", 0, size)
    base = bytearray(4096)
    base[0:4] = b"regf"
    struct.pack_into("<IIQIIIIII", base, 4, 1, 1, 0, 1, 5, 0, 1, root_offset, size)
    checksum = 0
    for (word,) in struct.iter_unpack("<I", bytes(base[:508])):
        checksum ^= word
    struct.pack_into("<I", base, 508, checksum)
    return bytes(base) + bytes(bins.buf)
