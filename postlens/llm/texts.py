"""Arrow text columns as flat arrays, in blocks of bounded size.

Tasks read whole texts, but in blocks of a few megabytes, so a task's memory
does not grow with its input.  A text larger than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROW_BITS = 18

# Multiplier of the rolling hashes and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(data, offsets)``: UTF-8 bytes of consecutive texts and where each starts and ends.

    Null texts count as empty.  All rows appear once, in order.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        last = min(last, row + (1 << BLOCK_ROW_BITS))
        yield data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (_BASE, _INVERSE))


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums, powers)`` such that ``(sums[j] - sums[i]) * powers[i]`` hashes the bytes i to j."""
    size = max(BLOCK_BYTES + 1, len(data) + 1)
    powers, inverses = _powers(1 << (size - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * inverses[: len(data)], out=sums[1:])
    return sums, powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte spans of whitespace-separated words, and where each text's words begin.

    Words never cross texts; ``first`` has one entry more than there are texts.
    ``gaps`` says for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] & inside[cuts + 1]).astype(bool)]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: a 64-bit hash of every word, and where each text's words begin."""
    starts, ends, first = word_spans(data, offsets, gaps)
    sums, powers = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * powers[starts]), first


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (rows by text) over each text; texts without rows give 0."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[:-1][full], axis=0)
    return out
