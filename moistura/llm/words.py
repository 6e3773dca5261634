"""Word boundaries and word hashes of many texts at once, as NumPy arrays.

Texts are worked on as UTF-8 bytes with A-Z lower-cased. A word is a run of
bytes that are no separators; hashes are 64 bits and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Separators of plain words: the ASCII white space 0x09-0x0D and 0x20.
WHITE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
#: Bytes of text worked on at once, which bounds the arrays' memory.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= SLICE_BYTES + 1:  # the table of a rare very long text is not kept
            _powers[int(base)] = table
    return table


def slices(texts: list[str | None], lower: bool = True) -> Iterator[list[bytes]]:
    """The texts in order as bytes, lower-cased if asked for, in lists of about ``SLICE_BYTES``."""
    part, size = [], 0
    for text in texts:
        data = text.encode() if isinstance(text, str) else b""
        data = data.lower() if lower else data
        if part and size + len(data) >= SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def located_words(part: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, ...]:
    """All words of the texts in order: (bytes of all texts, first byte of each word, its end, its hash, offsets).

    Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``; a line
    feed stands before, between and after the texts.
    """
    data = np.frombuffer(b"\n" + b"\n".join(part) + b"\n", dtype=np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_STEP, len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_STEP_INVERSE, len(data))[starts])
    text_starts = np.cumsum([1] + [len(x) + 1 for x in part])
    return data, starts, ends, hashes, np.searchsorted(starts, text_starts)


def word_hashes(part: list[bytes], separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the offsets at which each text's words begin.

    Text ``i`` has the words ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    return located_words(part, separators)[3:]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words count as one run of their own, none as nothing."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total += words[i:len(words) - n + 1 + i] * _PLACES[i]
    return mix(total + np.uint64(n))


def counted(hashes: Iterator[np.ndarray], together: int = 4_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes, ascending, and how often they occur, for about ``together`` of them at a time."""
    waiting, size = [], 0
    for some in hashes:
        waiting.append(some)
        size += len(some)
        if size >= together:
            yield np.unique(np.concatenate(waiting), return_counts=True)
            waiting, size = [], 0
    if waiting:
        yield np.unique(np.concatenate(waiting), return_counts=True)


def distinct_grams(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``n`` words."""
    for part in slices(texts):
        hashes, offsets = word_hashes(part)
        for i in range(len(part)):
            yield np.unique(gram_hashes(hashes[offsets[i]:offsets[i + 1]], n))
