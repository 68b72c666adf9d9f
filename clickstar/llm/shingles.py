"""Word shingles of whole texts and their 64-bit hashes."""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import xxhash


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included.

    A-Z are lower-cased; words end at ASCII white space and are joined by one
    space. A text of fewer words gives one hash of them all, a text without
    words none.
    """
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    if len(found) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[: len(found) - words]]
    shingles = [joined[a : b - 1] for a, b in zip(starts, ends[words - 1 :])]
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
