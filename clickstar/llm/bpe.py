"""Byte-level BPE encoding and decoding of whole texts.

A rank file lists every token's bytes and rank. A text is split by the
tokenizer's pattern; each piece is encoded by backtracking: take the longest
token at the current position that can stand beside the token before it, step
back when none can. A pair of tokens can stand side by side when merging their
joined bytes by rank gives back exactly those two tokens, which is remembered
per pair. The result equals merging the whole piece by rank, in linear time.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, read_table, schema_with, with_columns

# The split pattern of the rank files, with its classes left open: letters,
# numbers and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Pieces and token pairs remembered per worker before memory is released.
MOST_PIECES = 250_000
MOST_PAIRS = 500_000


def _pattern(letters: str, numbers: str, spaces: str) -> str:
    return PATTERN.replace("{L}", letters).replace("{N}", numbers).replace("{S}", spaces)


def _low_class(kind: str) -> str:
    """The characters below U+0100 of a general category, as a class body."""
    return "".join(re.escape(c) for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)


class ByteBpe:
    """Encoder and decoder of one rank file. Pickles as the file's bytes; tables are built on first use."""

    def __init__(self, rank_file: bytes) -> None:
        self.rank_file = rank_file
        self.ready = False

    def __getstate__(self) -> dict:
        return {"rank_file": self.rank_file, "ready": False}

    def prepare(self) -> ByteBpe:
        if not self.ready:
            rows = (line.split() for line in self.rank_file.splitlines() if line)
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
            self.tokens = {rank: token for token, rank in self.ranks.items()}
            self.longest = ahocorasick.Automaton()
            for token, rank in self.ranks.items():
                self.longest.add_word(token.decode("latin-1"), rank)
            self.span = max(map(len, self.ranks))
            # Texts within U+0000 to U+00FF take the standard library's faster matcher.
            self.narrow = re.compile(_pattern(_low_class("L"), _low_class("N"), r"\t-\r \x85\xa0"))
            self.wide = regex.compile(_pattern(r"\p{L}", r"\p{N}", SPACES))
            self.pieces: dict[str, bytes] = {}
            self.pairs: dict[tuple[bytes, bytes], bool] = {}
            self.ready = True
        return self

    def merge(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece by repeated merging of the lowest-ranked neighbours."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when their joined bytes are merged by rank."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def backtrack(self, piece: bytes) -> list[bytes]:
        """Tokens of a piece: longest matches first, stepping back where neighbours do not fit."""
        text, longest, ranks, pairs = piece.decode("latin-1"), self.longest.longest_prefix, self.ranks, self.pairs
        span, end = self.span, len(piece)
        chosen: list[bytes] = []
        last = b""
        dead: set[int] = set()
        at, size = 0, longest(text[:span])
        while at < end:
            while size:
                token = piece[at : at + size]
                if token in ranks and at + size not in dead:
                    fits = not last or pairs.get((last, token))
                    if fits or (fits is None and self.fits(last, token)):
                        break
                size -= 1
            if size:
                chosen.append(token)
                last = token
                at += size
                size = longest(text[at : at + span])
            elif not chosen:
                raise ValueError("the rank file lacks single-byte tokens of this text")
            else:
                dead.add(at)
                size = len(chosen.pop())
                last = chosen[-1] if chosen else b""
                at -= size
        return chosen

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one split piece, as little-endian unsigned 32-bit integers."""
        raw = piece.encode()
        whole = self.ranks.get(raw)
        tokens = [whole] if whole is not None else [self.ranks[t] for t in self.backtrack(raw)]
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= 64:
            if len(self.pieces) >= MOST_PIECES:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        try:
            text.encode("latin-1")
            found = self.narrow.findall(text)
        except UnicodeEncodeError:
            found = self.wide.findall(text)
        known, new = self.pieces.get, self.encode_piece
        return b"".join([known(p) or new(p) for p in found])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of token ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_ranks(rank_file: str) -> ByteBpe:
    with open(rank_file, "rb") as file:
        return ByteBpe(file.read())


def encode(df: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of column ``text`` as little-endian uint32 bytes.

    Null and empty texts give empty ids; invalid UTF-8 counts as replacement
    characters. Every other column is kept; a column called ``ids`` is replaced.
    """
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.prepare()
        for batch in rows:
            ids = [encoder.encode(t.decode("utf-8", "replace")) for t in byte_rows(batch.column(text))]
            yield with_columns(batch, {"ids": pa.array(ids, pa.binary())})

    return df.mapInArrow(batches, schema_with(df, "ids binary"))


def decode(df: DataFrame, bpe: ByteBpe, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the token ids of column ``ids`` stand for."""
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared.value.prepare()
        for batch in rows:
            found = [decoder.decode(x) for x in byte_rows(batch.column(ids))]
            yield with_columns(batch, {"decoded": pa.array(found, pa.binary())})

    return df.mapInArrow(batches, schema_with(df, "decoded binary"))


def rank_path(folder: str | None = None) -> str:
    """The 50k byte-level rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, id digest and decoded digest of every whole document."""
    bpe = load_ranks(rank_path())
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(texts, bpe).select("doc_id", "ids")
    return decode(encoded, bpe).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
