"""A wavelet matrix: token ids as bit planes that answer access, count and search from one file.

The first plane holds the highest bit of every id. Ids with a 0 there go before those with a 1,
each side in its old order, and the next plane holds the next bit in that order, and so on. The
number of ones before a position leads from plane to plane. Planes are cut into blocks that are
compressed one by one, with the number of ones before each, so a question opens a few blocks only.

File: magic, length of the directory, directory (JSON), compressed documents' lengths, blocks.
"""

from __future__ import annotations

import functools
import json
import struct

import numpy as np
import zstandard

MAGIC = b"WVMX0001"
BLOCK = 1 << 18  # bits


def pack(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray, width: int) -> bytes:
    """The file's bytes for the ids of consecutive documents; ``width`` is the number of bits of an id."""
    compress = zstandard.ZstdCompressor(level=1).compress
    parts: list[bytes] = [compress(np.asarray(lengths, "<i8").tobytes())]
    planes = []
    for bit in reversed(range(width)):
        ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
        packed = np.packbits(ones)
        blocks = []
        for start in range(0, len(packed), BLOCK // 8):
            parts.append(compress(packed[start:start + BLOCK // 8].tobytes()))
            blocks.append([len(parts[-1]), int(np.count_nonzero(ones[start * 8:start * 8 + BLOCK]))])
        planes.append(blocks)
        ids = np.concatenate([ids[~ones], ids[ones]])
    directory = json.dumps({"tokens": len(ids), "docs": doc_ids, "lengths": len(parts[0]), "planes": planes}).encode()
    return b"".join([MAGIC, struct.pack("<Q", len(directory)), directory, *parts])


class WaveletFile:
    """Answers questions about the ids in a packed file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a wavelet file")
        (size,) = struct.unpack_from("<Q", data, 8)
        directory = json.loads(data[16:16 + size])
        self.data, self.tokens, self.doc_ids = data, directory["tokens"], directory["docs"]
        at = 16 + size + directory["lengths"]
        self.lengths = np.frombuffer(zstandard.decompress(data[16 + size:at]), "<i8")
        self.places: list[list[tuple[int, int]]] = []
        self.ones: list[np.ndarray] = []
        for blocks in directory["planes"]:
            places = []
            for length, _ in blocks:
                places.append((at, at + length))
                at += length
            self.places.append(places)
            self.ones.append(np.cumsum([0] + [ones for _, ones in blocks]))
        self.width = len(self.places)
        self.block = functools.lru_cache(64)(self._block)

    def _block(self, plane: int, number: int) -> np.ndarray:
        start, stop = self.places[plane][number]
        return np.unpackbits(np.frombuffer(zstandard.decompress(self.data[start:stop]), np.uint8))

    def _rank(self, plane: int, position: int) -> int:
        """Ones before a position."""
        number, rest = divmod(position, BLOCK)
        before = int(self.ones[plane][number])
        return before + int(np.count_nonzero(self.block(plane, number)[:rest])) if rest else before

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """The position of the nth one or zero, counted from 0."""
        ones = self.ones[plane]
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK, self.tokens) - ones
        number = int(np.searchsorted(before, nth, "right")) - 1
        return number * BLOCK + int(np.flatnonzero(self.block(plane, number) == bit)[nth - int(before[number])])

    def _zeros(self, plane: int) -> int:
        return self.tokens - int(self.ones[plane][-1])

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        value = 0
        for plane in range(self.width):
            bit = int(self.block(plane, position // BLOCK)[position % BLOCK])
            ones = self._rank(plane, position)
            position = self._zeros(plane) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for plane in range(self.width):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            if token >> (self.width - 1 - plane) & 1:
                start, stop = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from start to stop (exclusive)."""
        if not 0 <= token < 1 << self.width:
            return 0
        first, last = self._range(token, start, self.tokens if stop is None else stop)
        return last - first

    def locate(self, token: int, nth: int) -> int:
        """The position of an id's nth occurrence, counted from 0."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        position = self._range(token, 0, 0)[0] + nth
        for plane in reversed(range(self.width)):
            bit = token >> (self.width - 1 - plane) & 1
            position = self._select(plane, bit, position - self._zeros(plane) * bit)
        return position

    def ids(self) -> np.ndarray:
        """All ids in their order: the planes are undone from the last to the first."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        ids = np.zeros(self.tokens, kind)
        for plane in reversed(range(self.width)):
            blocks = [self._block(plane, number) for number in range(len(self.places[plane]))]
            ones = np.concatenate(blocks)[:self.tokens].view(bool) if blocks else np.zeros(0, bool)
            zeros = self._zeros(plane)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | kind(1 << (self.width - 1 - plane))
            ids = before
        return ids
