"""Names of word windows: 64-bit hashes that are equal where the words are equal."""

from __future__ import annotations

import numpy as np

# Word hashes that a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

ODD = np.uint64(0x9E3779B97F4A7C15)
OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


class WordNames(dict):
    """Hash of a word given as bytes, computed at its first use."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of every ordered pair of names."""
    mixed = left * ODD + right * OTHER_ODD
    mixed ^= mixed >> np.uint64(32)
    mixed *= ODD
    return mixed ^ (mixed >> np.uint64(29))


def window_names(words: np.ndarray, length: int) -> np.ndarray:
    """Name of every run of ``length`` words, by its start; empty if there are fewer words.

    Runs grow by doubling: two runs side by side, or overlapping in the last step,
    make one of up to twice their length.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    names, width = words, 1
    while width < length:
        step = min(width, length - width)
        names = pair_names(names[:-step], names[step:])
        width += step
    return names


def running_least(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every ``length`` consecutive values."""
    if len(values) < length:
        return np.zeros(0, values.dtype)
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
