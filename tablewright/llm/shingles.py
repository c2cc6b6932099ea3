"""64-bit hashes of words and word shingles for whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEPARATORS = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed together, unless one text is longer.
_BLOCK = 1 << 22


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte; A-Z have those of a-z."""
    lower = np.arange(256)
    lower[65:91] += 32
    return mixed((lower.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    ends, start = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1], 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, int(ends[start]) + _BLOCK, "right")) - 1)
        yield start, stop
        start = stop


def shingle_hashes(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the hashes of its shingles of ``words`` words in order, repeats included.

    Words are runs without ASCII white space, A-Z taken as a-z. A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    values, is_gap = _byte_values(), np.zeros(256, bool)
    is_gap[_SEPARATORS] = True
    up, down = _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 1 << 64), _BLOCK + 1)
    texts = texts.fill_null("")
    for start, stop in _blocks(texts):
        block = texts.slice(start, stop - start)
        ends = np.frombuffer(block.buffers()[1], "i4")[block.offset : block.offset + len(block) + 1]
        data = np.frombuffer(block.buffers()[2], "u1")[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, "u1")
        ends = ends - ends[0]
        if len(data) >= len(up):
            up, down = _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
        inside = ~is_gap[data]
        # A word begins after a gap or where a text begins, and ends before a gap or at a text's end.
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
        first[inner] = inside[inner]
        last[inner - 1] = inside[inner - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=total[1:])
        word = mixed((total[end] - total[begin]) * down[begin])
        combined = np.zeros(max(len(word) - words + 1, 0), np.uint64)
        for i in range(words):
            combined = combined * np.uint64(_BASE) + word[i : i + len(combined)]
        combined = mixed(combined)
        of_text = np.searchsorted(begin, ends)
        for a, b in zip(of_text[:-1], of_text[1:], strict=True):
            if b - a >= words:
                yield combined[a : b - words + 1]
            elif b > a:
                short = np.uint64(b - a)
                for value in word[a:b]:
                    short = short * np.uint64(_BASE) + value
                yield mixed(np.array([short], np.uint64))
            else:
                yield combined[:0]
