"""Document fingerprints by one-permutation MinHash with packed low-order bits.

Each five-word shingle is hashed once. The top bits of the hash choose one of
``BINS`` bins and the smallest hash of each bin is kept. An empty bin borrows
from another one: it follows its own fixed random sequence of bins to the
first filled one. Only the lowest ``BITS`` bits of each bin are stored. Two
fingerprints agree in a bin with the likeness of their shingle sets plus the
chance that unequal hashes agree in their low bits, which is subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstar.llm.common import bound_batches, byte_rows, schema_with, with_columns
from clickstar.llm.shingles import shingle_hashes

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 8  # one byte a bin
SEED = 42


def detours(attempts: int = 1024) -> np.ndarray:
    """For each bin, the bins it turns to in order when it is empty."""
    return np.random.default_rng(SEED).integers(0, BINS, (attempts, BINS))


def _all_detours(turns: np.ndarray) -> Iterator[np.ndarray]:
    """``turns`` in blocks, then further ones without end."""
    yield from (turns[i : i + 64] for i in range(0, len(turns), 64))
    rng = np.random.default_rng([SEED, len(turns)])
    while True:
        yield rng.integers(0, BINS, (1024, BINS))


def sketch(text: bytes, turns: np.ndarray) -> bytes:
    """Fingerprint of a whole text; a text without words counts as one empty shingle."""
    hashes = np.sort(shingle_hashes(text, SHINGLE_WORDS, SEED))
    if not len(hashes):
        hashes = np.zeros(1, np.uint64)
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    low = np.zeros(BINS, np.uint8)
    low[bins[first]] = hashes[first].astype(np.uint8)
    empty = np.flatnonzero(~filled)
    for block in _all_detours(turns):
        if not len(empty):
            break
        hits = filled[block[:, empty]]
        found = hits.any(axis=0)
        source = block[hits.argmax(axis=0), empty]
        low[empty[found]] = low[source[found]]
        empty = empty[~found]
    return low.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard likeness of the shingle sets behind two fingerprints, from 0 to 1."""
    agree = float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))
    chance = 1 / (1 << BITS)
    return max(0.0, (agree - chance) / (1 - chance))


def with_sketches(df: DataFrame, texts: Mapping[str, str], pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add fingerprints and likenesses, replacing the text columns they come from.

    ``texts`` maps each new fingerprint column (hexadecimal) to its text column;
    ``pairs`` maps each new likeness column to two of the fingerprint columns.
    Equal texts have equal fingerprints; null counts as empty, and all texts
    without words are alike. Other columns are kept unless a new one has
    their name.
    """
    bound_batches(df.sparkSession)
    turns = detours()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            made = {new: [sketch(t, turns) for t in byte_rows(batch.column(old))] for new, old in texts.items()}
            new = {name: pa.array([x.hex() for x in values], pa.string()) for name, values in made.items()}
            for name, (a, b) in pairs.items():
                new[name] = pa.array([likeness(x, y) for x, y in zip(made[a], made[b])], pa.float64())
            rest = batch.select([n for n in batch.schema.names if n not in texts.values()])
            yield with_columns(rest, new)

    kinds = [f"{name} string" for name in texts] + [f"{name} double" for name in pairs]
    return df.mapInArrow(batches, schema_with(df.drop(*texts.values()), ", ".join(kinds)))
