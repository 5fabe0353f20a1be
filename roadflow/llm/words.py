"""Words of whole texts as arrays: what the text operators share inside Spark tasks.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split`` cuts UTF-8 text at exactly those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

WHITE_SPACE = b" \t\n\r\x0b\x0c"

# Characters of text that are worked on at a time, which bounds a task's memory.
SLICE_CHARS = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def slices(texts: Iterable[str | None], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in lists of at most ``most`` characters, or of one longer text."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def hashed_words(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, and the offsets at which each text's words begin and end."""
    seen = _WordHashes()
    parts, ends = [], [0]
    for text in texts:
        raw = text.encode("utf-8", "replace")
        words = (raw.lower() if lower else raw).split()
        parts.append(np.fromiter(map(seen.__getitem__, words), np.uint64, len(words)))
        ends.append(ends[-1] + len(words))
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.array(ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> _SHIFT)) * _ODD
    values = (values ^ (values >> _SHIFT)) * _ODD
    return values ^ (values >> _SHIFT)


def word_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out *= _ODD
        out += words[i : i + n]
    return mixed(out)


def text_of_positions(offsets: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's words."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]
