"""Training-order shards: token sequences written once, in the order they are trained on.

The tokens of all documents form one stream, cut into sequences of equal
length. A keyed Feistel permutation gives every sequence its slot in a global
random order; it needs no table, and values outside the range of slots are
permuted again until they fall inside. Each shard holds a range of slots,
every sequence at a fixed stride, so a training run reads shards from front to
back and resumes at any slot by one seek.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, read_table
from clickstar.llm.files import located, replaced
from clickstar.session import run_dir

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 16 * 1024 * 1024
KEY = 0x5EED
ROUNDS = 6

# Byte-level token ids: the UTF-8 bytes, and two values that no UTF-8 text holds.
END_OF_TEXT = b"\xff"
FILL = b"\xfe"


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of the given indexes in a permutation of 0 to ``size`` - 1 chosen by ``key``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    slots, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = slots[todo] >> half, slots[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        slots[todo] = (left << half) | right
        todo = todo[slots[todo] >= size]
    return slots.astype(np.int64)


def write_shards(
    df: DataFrame, folder: str, tokens: str = "tokens", token_bytes: int = 1, fill: bytes = FILL,
    sequence_tokens: int = SEQUENCE_TOKENS, key: int = KEY,
) -> DataFrame:
    """Write the binary column ``tokens`` of ``(doc_id, tokens)`` as shards under ``folder``.

    Tokens are fixed-width ids of ``token_bytes`` bytes; null counts as none.
    The last sequence is filled up with the id ``fill``. Returns the manifest,
    stored beside the shards: one row per sequence with ``slot``, ``shard``,
    ``byte_offset``, and ``doc_ids``, the documents with tokens in it. Documents
    without an id are written but not listed. An empty table gives no shards
    and an empty manifest.

    The table is read twice and must come in the same partitions both times,
    as stored tables do; a task that finds another number of tokens fails.
    """
    bound_batches(df.sparkSession)
    stride = sequence_tokens * token_bytes
    per_shard = max(1, SHARD_BYTES // stride)
    rows = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(tokens, F.lit(b"")).alias("tokens"))
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("tokens")).alias("size"))
    # One number per task.
    parts = {row["part"]: row["size"] for row in sizes.collect()}
    starts, total = {}, 0
    for part in sorted(parts):
        starts[part], total = total, total + parts[part]
    count = -(-total // stride)
    last = max((p for p in parts if parts[p]), default=None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This partition's share of the stream, cut at sequence bounds."""
        part, at, held, owners = None, 0, bytearray(), []

        def pieces(everything: bool) -> pa.RecordBatch:
            nonlocal at, held, owners
            made, begun = [], 0
            while begun < len(held):
                size = stride - at % stride
                if len(held) - begun < size:
                    if not everything:
                        break
                    size = len(held) - begun
                inside = [d for d, a, b in owners if a < at + size and b > at]
                made.append((at // stride, at % stride, bytes(held[begun : begun + size]), inside))
                begun, at = begun + size, at + size
                owners = [o for o in owners if o[2] > at]
            held = held[begun:]
            index, within, data, docs = zip(*made) if made else ((), (), (), ())
            slot = permuted(np.array(index, np.int64), count, key)
            columns = [pa.array(slot), pa.array(within, pa.int32()), pa.array(data, pa.binary()), pa.array(docs, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["slot", "within", "data", "doc_ids"])

        for batch in batches:
            if part is None:
                part = batch.column(2)[0].as_py()
                at = starts.get(part, 0)
            end = at + len(held)
            for doc, data in zip(batch.column(0).to_pylist(), byte_rows(batch.column(1))):
                if data:
                    owners.append((doc, end, end + len(data)))
                    held += data
                    end += len(data)
                if len(held) > SHARD_BYTES // 4:
                    yield pieces(False)
        if part is not None:
            if at + len(held) != starts.get(part, 0) + parts.get(part, 0):
                raise RuntimeError("the table changed while it was written")
            if part == last:
                held += fill * ((-(at + len(held)) % stride) // token_bytes)
            yield pieces(True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard's sequences one behind the other."""
        shard, writer, out, made = None, None, None, []

        def manifest() -> pa.RecordBatch:
            slots, docs = [m[0] for m in made], [sorted({d for d in m[1] if d is not None}) for m in made]
            offsets = [s % per_shard * stride for s in slots]
            columns = [pa.array(slots, pa.int64()), pa.array([s // per_shard for s in slots], pa.int32()), pa.array(offsets, pa.int64()), pa.array(docs, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["slot", "shard", "byte_offset", "doc_ids"])

        for batch in batches:
            for slot, data, docs in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if slot // per_shard != shard:
                    if writer:
                        writer.__exit__(None, None, None)
                        yield manifest()
                        made.clear()
                    shard = slot // per_shard
                    writer = replaced(shard_path(folder, shard))
                    out = writer.__enter__()
                out.write(data)
                if made and made[-1][0] == slot:
                    made[-1][1].extend(docs)
                else:
                    made.append((slot, list(docs)))
        if writer:
            writer.__exit__(None, None, None)
            yield manifest()

    cut_rows = rows.withColumn("part", F.spark_partition_id()).mapInArrow(
        cut, "slot long, within int, data binary, doc_ids array<long>"
    )
    ordered = cut_rows.repartitionById(max(1, -(-count // per_shard)), F.floor(F.col("slot") / per_shard).cast("int"))
    written = ordered.sortWithinPartitions("slot", "within").mapInArrow(
        write, "slot long, shard int, byte_offset long, doc_ids array<long>"
    )
    written.write.parquet(f"{folder}/manifest")
    return df.sparkSession.read.parquet(f"{folder}/manifest")


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/shard-{shard:08d}.bin"


def sequences(folder: str, slot: int = 0, stride: int = SEQUENCE_TOKENS) -> Iterator[bytes]:
    """The sequences from ``slot`` on, in training order; ``stride`` is a sequence's length in bytes."""
    per_shard = max(1, SHARD_BYTES // stride)
    shard, skip = divmod(slot, per_shard)
    store, _ = located(folder)
    while store.get_file_info(path := located(shard_path(folder, shard))[1]).is_file:
        with store.open_input_file(path) as file:
            file.seek(skip * stride)
            while data := file.read(stride):
                yield data
        shard, skip = shard + 1, 0


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-level token ids in shards; returns the slot of every sequence."""
    docs = read_table(spark, folder, "documents")
    tokens = F.concat(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(END_OF_TEXT))
    return write_shards(docs.select("doc_id", tokens.alias("tokens")), run_dir(spark, "training-order"))
