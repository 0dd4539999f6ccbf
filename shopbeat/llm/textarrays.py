"""Array views of Arrow text columns: word bounds, span hashes and sliding minima.

A batch of texts is handled as one byte array with row bounds, so that the work per byte is a few
vectorised passes however many texts there are. Batches are cut into slices of bounded size; a text
longer than a slice is taken alone and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_PRIME = 2**61 - 1
_BASE = 0x9E3779B97F4A7C15 % _PRIME
_BYTE_CODES = np.random.default_rng(20).integers(1, _PRIME, 256).astype(np.uint64)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII capitals to small letters; the bytes of letters and digits, all beyond ASCII included.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ALNUM = np.zeros(256, bool)
ALNUM[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row bounds of each slice of a string or binary column; null reads as empty."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's first word; ``inside`` marks the bytes of words."""
    within = inside[data]
    begins, finishes = within.copy(), within.copy()
    begins[1:] &= ~within[:-1]
    finishes[:-1] &= ~within[1:]
    filled = bounds[1:] > bounds[:-1]
    begins[bounds[:-1][filled]] = within[bounds[:-1][filled]]
    finishes[bounds[1:][filled] - 1] = within[bounds[1:][filled] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LOW, _P = np.uint64(2**31 - 1), np.uint64(_PRIME)
_1, _30, _31, _61 = (np.uint64(n) for n in (1, 30, 31, 61))


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = (x & _P) + (x >> _61)
    return np.where(x >= _P, x - _P, x)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime 2^61 - 1 of numbers below it, by halves that fit 64 bits."""
    a1, a0, b1, b0 = a >> _31, a & _LOW, b >> _31, b & _LOW
    middle = a1 * b0 + a0 * b1
    return _reduced((a1 * b1 << _1) + (middle >> _30) + ((middle & (_LOW >> _1)) << _31) + a0 * b0)


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, _PRIME))):
            powers = getattr(cls, name)
            while len(powers) < n:
                next_ = np.uint64(pow(factor, len(powers), _PRIME))
                powers = np.concatenate([powers, _times(powers, next_)])
            setattr(cls, name, powers)
        return cls.up, cls.down


class SpanHashes:
    """Hashes of any spans of a symbol sequence, equal for equal spans, from one pass of prefix sums.

    Symbols are bytes, or 64-bit hashes of longer units such as words. Sums are polynomials modulo a prime:
    modulo a power of two, long texts of two alternating words would collide.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        symbols = _BYTE_CODES[symbols] if symbols.dtype == np.uint8 else _reduced(symbols)
        up, self._down = _Powers.to(self.size + 1)
        terms = _times(symbols, up[: self.size])
        self._low, self._high = np.zeros(self.size + 1, np.uint64), np.zeros(self.size + 1, np.uint64)
        np.cumsum(terms & _LOW, dtype=np.uint64, out=self._low[1:])
        np.cumsum(terms >> _31, dtype=np.uint64, out=self._high[1:])

    def _between(self, start, end, down: np.ndarray) -> np.ndarray:
        high = self._high[end] - self._high[start]
        sums = (high >> _30) + ((high & (_LOW >> _1)) << _31) + self._low[end] - self._low[start]
        return mixed(_times(_reduced(sums), down))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._between(starts, ends, self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` symbols from every position that has as many."""
        n = self.size - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        return self._between(slice(0, n), slice(width, None), self._down[:n])


def word_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word."""
    return SpanHashes(data).spans(starts, ends)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every pair, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions inside any of the given spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
