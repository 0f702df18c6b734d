"""Whole-batch text scanning with NumPy, for use inside Arrow tasks.

A batch of texts is handled as one UTF-8 byte array plus the offsets at which
each text starts, so words and spans are found and hashed without a Python
loop over texts. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                 np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables up to four batches long are kept."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, 1), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if n <= 4 * BATCH_BYTES:
            _POWERS[base] = kept
    return kept[:n]


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a record batch into runs of rows with about ``size`` text bytes (one
    row at least); yields each run with its bytes and text offsets."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield (batch.slice(at, end - at), data[offsets[at]:offsets[end]],
               offsets[at:end + 1] - offsets[at])
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every run of bytes without white space
    (space and 0x09 to 0x0D); a word never crosses two texts."""
    word = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``span_hashes`` for each run of ``size`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    n = len(data) - size + 1
    return mix((sums[size:] - sums[:n]) * _powers(pow(_BASE, -1, 1 << 64), n) + np.uint64(size))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` neighbouring word hashes."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(_powers(_BASE, size + 1)[1:]):
        total += words[k:k + n] * weight
    return mix(total)
