"""64-bit hashes of words, shared by operators that compare word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word.  Words are separated by ASCII white space and
    compared with A-Z in lower case; a null text has none."""
    words = (text or "").encode("utf-8").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of word sequences after one more word each."""
    return mix(sequences) * ODD + words
