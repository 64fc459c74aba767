"""Words of whole texts as numpy arrays, a slice of an Arrow batch at a time.

A word is a run of word bytes; which bytes those are is a 256-entry table, so
non-ASCII characters stay whole. Every word gets a 64-bit hash of its bytes
that does not depend on where it stands, and runs of k words get a hash made
from those. Memory is bounded by the slice, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text is one slice.
SLICE_BYTES = 1 << 20
#: Bytes hashed at once.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: ASCII capitals to small letters, everything else unchanged.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but blanks and the control characters tab to carriage return.
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, small letters and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = values ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def own_hashes(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes made different in each text, whose numbers are given.

    A one-byte word's hash is a small number mixed without a seed, so the texts' numbers are mixed with one.
    """
    return mix(hashes + mix(text.astype(np.uint64), _BASE))


@dataclass
class Words:
    """Words of some texts, text after text; text i has the words first[i] to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray  # byte where a word starts, and the one after its end, in ``data``
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray  # byte where text i starts; one more entry for the end

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes."""
        return self.spans(self.start, self.end)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start to its end, wherever they stand; starts and ends are in ascending order."""
        before, upto, undo = (np.empty(len(start), np.uint64) for _ in range(3))
        total, power, inverse = np.zeros(1, np.uint64), 1, 1
        for low in range(0, len(self.data) + 1, BLOCK_BYTES):
            block = self.data[low : low + BLOCK_BYTES]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((block.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(block)), out=sums[1:])
            if low:
                sums = sums * np.uint64(power) + total
            # Of all sums only those before a span and up to its end are kept.
            for places, found in ((start, before), (end, upto)):
                a, b = np.searchsorted(places, [low, low + BLOCK_BYTES])
                found[a:b] = sums[places[a:b] - low]
            a, b = np.searchsorted(start, [low, low + BLOCK_BYTES])
            undo[a:b] = _power_table(_BASE_INVERSE, len(sums))[start[a:b] - low] * np.uint64(inverse)
            total = sums[-1:]
            power, inverse = (x * pow(base, BLOCK_BYTES, 1 << 64) % (1 << 64) for x, base in ((power, _BASE), (inverse, _BASE_INVERSE)))
        return mix((upto - before) * undo)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of k words inside one text, and a hash of each."""
        text = self.text
        starts = np.flatnonzero(text[: len(text) - k + 1] == text[k - 1 :]) if len(text) >= k else np.empty(0, np.int64)
        return starts, run_hashes(self.hashes, k)[starts]


def run_hashes(hashes: np.ndarray, k: int, salt: int = 0) -> np.ndarray:
    """A hash of each k word hashes in a row; another salt gives an independent one."""
    n = max(0, len(hashes) - k + 1)
    value, hashes = np.zeros(n, np.uint64), mix(hashes, salt) if salt else hashes
    for j in range(k):
        value = value * np.uint64(_BASE) + hashes[j : j + n]
    return mix(value)


def words_of(texts: pa.Array, word_bytes: np.ndarray, lower: bool) -> Words:
    """All words of all texts; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        none, zero = np.empty(0, np.int64), np.zeros(1, np.int64)
        return Words(zero, none, none, np.empty(0, np.uint8), zero)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    at = at - at[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    # A text's first byte starts a word even if the text before it ends in one.
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(np.searchsorted(start, at), start, end, data, at)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; a row is never cut."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def long_column(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as the signed ones that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def list_column(values: pa.Array, first: np.ndarray) -> pa.Array:
    """A list for each row; row i has the values first[i] to first[i + 1]."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of the pool one after another, and where each begins (with one more entry for the end)."""
    sizes = lengths[picks]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return pool[np.arange(at[-1]) + np.repeat(starts[picks] - at[:-1], sizes)], at
