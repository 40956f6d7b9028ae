"""Word shingles of whole texts as 64-bit hashes, computed batch by batch with NumPy.

Words are maximal runs of characters other than ASCII white space, with A-Z
lower-cased.  A text's set holds the distinct hashes of its ``WORDS``-word
shingles; a shorter text has its whole word sequence as one shingle, and a
text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed together in runs of about this many bytes.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[_SPACE] = 0
    return codes


_CODES = _byte_codes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of an odd number modulo 2^64, extended when a longer run needs them."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(n, self.base)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table


_up, _down = _Powers(_STEP), _Powers(_STEP_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2^64, and of its inverse."""
    return _up(n), _down(n)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; nulls are empty texts."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in UTF-8 bytes."""
    gap = np.empty(len(data) + 2, bool)
    gap[0] = gap[-1] = True
    gap[1:-1] = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _up(len(data) + 1)[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _down(len(data) + 1)[starts])


def runs_of_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts in runs: their bytes, each text followed by a space, and where each begins."""
    data, offsets = text_buffers(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        yield np.insert(data[offsets[first] : offsets[last]], bounds[1:], 32), bounds + np.arange(len(bounds))
        first = last


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order."""
    for data, bounds in runs_of_texts(texts):
        starts, words = word_hashes(data)
        cuts = np.searchsorted(starts, bounds)
        full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            full = full * np.uint64(_STEP) + words[k : k + len(full)]
        full = mix(full)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= WORDS:
                own = np.sort(full[a : b - WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b].tolist():
                    short = np.uint64((int(short) * _STEP + w) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([short]))
            else:
                yield np.zeros(0, np.uint64)
