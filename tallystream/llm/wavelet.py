"""A wavelet matrix: a token sequence as bit-planes, with rank counts made when it is read."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

BLOCK = 512  # bits between two stored counts
_HEAD = "<4sBQ"


class WaveletMatrix:
    """Planes from the highest bit down; each level moves the zeros of the last one to the front.

    A file holds the mark ``WMX1``, the number of planes, the number of tokens,
    and for each plane its packed bits, zstd-compressed, behind their length.
    """

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        pad = -size % BLOCK
        self.ones = [np.r_[0, np.cumsum(np.bitwise_count(np.r_[p, np.zeros((BLOCK + pad) // 8 + 8, np.uint8)][: (size + pad) // 8]
                                                        .reshape(-1, BLOCK // 8)).sum(1, dtype=np.int64))] for p in planes]
        self.zeros = [size - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes, now = [], tokens
        for level in range(bits - 1, -1, -1):
            one = now & now.dtype.type(1 << level) != 0
            planes.append(np.packbits(one))
            now = np.concatenate((now[~one], now[one]))
        return cls(len(tokens), planes)

    def to_bytes(self) -> bytes:
        out = [struct.pack(_HEAD, b"WMX1", len(self.planes), self.size)]
        for plane in self.planes:
            packed = zstandard.compress(plane.tobytes(), 1)
            out += [struct.pack("<Q", len(packed)), packed]
        return b"".join(out)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        mark, bits, size = struct.unpack_from(_HEAD, data)
        if mark != b"WMX1":
            raise ValueError("not a token file")
        at, planes = struct.calcsize(_HEAD), []
        for _ in range(bits):
            (length,) = struct.unpack_from("<Q", data, at)
            planes.append(np.frombuffer(zstandard.decompress(data[at + 8: at + 8 + length], max_output_size=size // 8 + 1), np.uint8))
            at += 8 + length
        return cls(size, planes)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        block = at // BLOCK
        out = self.ones[level][block].copy()
        plane, first = self.planes[level], block * (BLOCK // 8)
        whole = at // 8 - first
        for k in range(BLOCK // 8):
            more = whole > k
            if not more.any():
                break
            out[more] += np.bitwise_count(plane[first[more] + k])
        rest = at % 8
        tail = rest > 0
        out[tail] += np.bitwise_count(plane[at[tail] // 8] >> (8 - rest[tail]).astype(np.uint8))
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given positions."""
        at = np.asarray(at, np.int64)
        token = np.zeros(len(at), np.int64)
        for level in range(len(self.planes)):
            one = (self.planes[level][at // 8] >> (7 - at % 8).astype(np.uint8) & 1).astype(bool)
            before = self._rank(level, at)
            at = np.where(one, self.zeros[level] + before, at - before)
            token = token * 2 + one
        return token

    def _range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Where the token's occurrences in ``[start, stop)`` lie after the last level."""
        ends = np.array([start, stop], np.int64)
        for level in range(len(self.planes)):
            before = self._rank(level, ends)
            ends = self.zeros[level] + before if token >> (len(self.planes) - 1 - level) & 1 else ends - before
        return ends

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often the token occurs in ``[start, stop)``."""
        low, high = self._range(token, start, self.size if stop is None else stop)
        return int(high - low)

    def _select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where the ones (zeros) with the given numbers stand; only blocks that hold them are unpacked."""
        before = self.ones[level] if bit else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        used, own = np.unique(np.searchsorted(before, nth, "right") - 1, return_inverse=True)
        at = used[:, None] * (BLOCK // 8) + np.arange(BLOCK // 8)
        plane = self.planes[level]
        held = np.where(at < len(plane), plane[np.minimum(at, len(plane) - 1)], 0).astype(np.uint8)
        block, place = np.nonzero(np.unpackbits(held, axis=1) == bit)
        first = np.searchsorted(block, np.arange(len(used)))
        return used[own] * BLOCK + place[first[own] + nth - before[used[own]]]

    def positions(self, token: int) -> np.ndarray:
        """All positions of the token in ascending order, found from the last level upwards."""
        at = np.arange(*self._range(token, 0, self.size))
        for level in range(len(self.planes) - 1, -1, -1):
            if not len(at):
                break
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - (self.zeros[level] if bit else 0))
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        now = np.zeros(self.size, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            before = np.empty_like(now)
            before[~one] = now[: self.zeros[level]]
            before[one] = now[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            now = before
        return now
