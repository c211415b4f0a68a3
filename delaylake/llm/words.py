"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of word bytes; a 256-entry table says which bytes those are and
what each counts as, so lower-casing and splitting are one table look-up.  Equal
words have equal hashes wherever they stand, and no Python object is made per word.
Words hash as polynomials modulo 2**64.  These can be equal for long words of the same
letters in another order (Thue-Morse words of 1024 letters), so long words get a digest.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SEGMENT_BYTES = 1 << 20
#: Words of more bytes than this are hashed by a digest.
POLYNOMIAL_BYTES = 64


def byte_table(word_bytes: bytes) -> np.ndarray:
    """Hash value of each byte, zero where the byte separates words; A-Z count as a-z."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    table = np.zeros(256, np.uint64)
    for byte in word_bytes:
        table[byte] = values[byte + 32 if 65 <= byte <= 90 else byte]
    return table


NOT_BLANK = byte_table(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
ALPHANUMERIC = byte_table(bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept as long as ever needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SEGMENT_BYTES + 1)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                for base in (BASE, pow(BASE, -1, 2**64))
            )
        return self.up[:n], self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins (plus the end); null is empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def _digest_long_words(hashes: np.ndarray, values: np.ndarray, starts: np.ndarray) -> None:
    """Replace the hashes of long words; ``values`` is zero between words."""
    ends = np.append(starts[1:], len(values))
    for i in np.flatnonzero(ends - starts > POLYNOMIAL_BYTES):
        word = values[starts[i] : ends[i]]
        if word[POLYNOMIAL_BYTES]:
            hashes[i] = int.from_bytes(blake2b(word[word != 0].tobytes(), digest_size=8).digest())


def hashed_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (plus the end)."""
    data, bounds = text_bytes(texts)
    hashes, places, low = [], [], 0
    while low < len(data):
        high = min(low + SEGMENT_BYTES, len(data))
        values = table[data[low:high]]
        if high < len(data) and values[-1]:
            # End the segment between two words; a word longer than a segment is taken whole.
            gaps = np.flatnonzero(values == 0)
            while not len(gaps) and high < len(data):
                high = min(low + 2 * (high - low), len(data))
                values = table[data[low:high]]
                gaps = np.flatnonzero(values == 0)
            if high < len(data):
                high = low + int(gaps[-1]) + 1
                values = values[: high - low]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, high)] - low
        first[begins] |= inside[begins]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = _POWERS.upto(high - low)
            hashes.append(mix(np.add.reduceat(values * up, starts) * down[starts]))
            _digest_long_words(hashes[-1], values, starts)
            places.append(starts + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words; for fewer words, one hash of them all."""
    size = min(size, len(words))
    if size == 0:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + len(total)]
    return mix(total + np.uint64(size))
