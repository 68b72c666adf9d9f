"""Web archives in seekable Zstandard bundles.

Records are grouped into independently compressed frames; a seek table at the
end of each bundle gives every frame's size, so any plain Zstandard reader can
read a bundle through and an indexed reader can open one frame. An index maps
each record to its bundle, frame and place inside the frame. Pages with equal,
long enough payloads are stored once: one record keeps the payload, the others
revisit it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, read_table
from clickstar.llm.files import located, replaced
from clickstar.session import run_dir, shuffle_partitions

LEAST_SHARED = 1000
FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 16 * 1024 * 1024
CAPTURED = "1970-01-01T00:00:00Z"

# Magic numbers of the seekable format: the skippable frame and its footer.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER = re.compile(rb"([\w-]+): ([^\r\n]*)\r\n")


def record_id(page: int | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def page_of(name: str) -> int | None:
    """The page id in a record's id."""
    page = name.strip("<>").rpartition(":")[2]
    return None if page == "none" else int(page)


def record(page: int | None, url: str, payload: bytes, digest: str, original: int | None, captured: str) -> bytes:
    """One record; with ``original`` it holds the HTTP header only and refers to that page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, refers = "response", ""
    if original is not None:
        kind, refers = "revisit", f"WARC-Refers-To: {record_id(original)}\r\nWARC-Profile: {PROFILE}\r\n"
    block = http if original is not None else http + payload
    address = re.sub(r"\s+", "%20", (url or "about:blank").strip())
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id(page)}\r\nWARC-Date: {captured}\r\n"
        f"WARC-Target-URI: {address}\r\n{refers}WARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a run of whole records."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 2
        fields = {k.decode().lower(): v.decode() for k, v in HEADER.findall(data, at, end)}
        size = int(fields["content-length"])
        yield fields, data[end + 2 : end + 2 + size]
        at = end + 2 + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer that lists each frame's compressed and original size."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_bounds(tail: bytes) -> list[tuple[int, int, int]]:
    """From a bundle's last bytes: each frame's start, compressed size and original size."""
    count, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    found, start = [], 0
    for packed, size in struct.iter_unpack("<II", tail[-9 - 8 * count : -9]):
        found.append((start, packed, size))
        start += packed
    return found


def originals(pages: DataFrame) -> DataFrame:
    """``(page_id, originals)``: for pages whose payload another page keeps, that page (the one with the largest id) by digest."""
    facts = pages.select("page_id", "digest").where(F.octet_length("payload") >= LEAST_SHARED)
    keeper = facts.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    keeper = keeper.where("pages > 1").drop("pages")
    copies = facts.join(keeper, "digest").where("page_id <> original").distinct()
    return copies.groupBy("page_id").agg(F.map_from_entries(F.collect_list(F.struct("digest", "original"))).alias("originals"))


def write_archives(df: DataFrame, folder: str, captured: str = CAPTURED) -> DataFrame:
    """Write ``(page_id, url, html)`` as bundles under ``folder``; returns the index, stored beside them.

    The index has ``page_id``, ``bundle``, ``frame``, ``offset`` in the frame
    and ``length``. Null html is an empty payload, a null url ``about:blank``.
    Every row gives a record, repeated rows too. A page without an id is always
    stored in full.
    """
    spark = df.sparkSession
    bound_batches(spark)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = df.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Dealt out by page before the join, the payloads are shuffled once.
    rows = pages.repartition(shuffle_partitions(spark), "page_id").join(originals(pages), "page_id", "left")
    rows = rows.withColumn("original", F.col("originals")[F.col("digest")]).sortWithinPartitions("page_id", "digest", "url")
    rows = rows.select("page_id", "url", "payload", "digest", "original", F.spark_partition_id().alias("part"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        kinds = {"page_id": pa.int64(), "bundle": pa.string(), "frame": pa.int32(), "offset": pa.int64(), "length": pa.int64()}
        names = list(kinds)
        frame, frames, index, data, number = bytearray(), [], [], [], 0

        def close_frame() -> None:
            if frame:
                data.append(packer.compress(bytes(frame)))
                frames.append((len(data[-1]), len(frame)))
                frame.clear()

        def close_bundle(part: int) -> pa.RecordBatch:
            nonlocal number
            close_frame()
            name = f"bundle-{part:06d}-{number:06d}.warc.zst"
            with replaced(f"{folder}/bundles/{name}") as out:
                for piece in [*data, seek_table(frames)]:
                    out.write(piece)
            rows = [(page, name, *place) for page, *place in index]
            for held in (frames, index, data):
                held.clear()
            number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, kinds[n]) for c, n in zip(zip(*rows), names)], names)

        part = 0
        for batch in batches:
            for page, url, payload, digest, original, part in zip(*(c.to_pylist() for c in batch.columns)):
                made = record(page, url, payload, digest, original, captured)
                index.append((page, len(frames), len(frame), len(made)))
                frame += made
                if len(frame) >= FRAME_BYTES:
                    close_frame()
                    if sum(f[0] for f in frames) >= BUNDLE_BYTES:
                        yield close_bundle(part)
        if index:
            yield close_bundle(part)

    written = rows.mapInArrow(write, "page_id long, bundle string, frame int, offset long, length long")
    store, path = located(f"{folder}/bundles")
    store.create_dir(path, recursive=True)
    written.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_record(folder: str, bundle: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record by its index entry; reads the seek table and a single frame."""
    store, path = located(f"{folder}/bundles/{bundle}")
    with store.open_input_file(path) as file:
        file.seek(file.size() - 9)
        count = struct.unpack("<I", file.read(4))[0]
        file.seek(file.size() - 9 - 8 * count)
        start, packed, size = frame_bounds(file.read())[frame]
        file.seek(start)
        data = zstandard.ZstdDecompressor().decompress(file.read(packed), size)
    return next(parse(data[offset : offset + length]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the bundles under ``folder``: its payload's size and digest, type, and what it refers to.

    Size and digest of a response are taken from the stored payload, those of a revisit from its headers.
    """
    bound_batches(spark)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for value in batch.column(0):
                view = memoryview(value.as_buffer())
                found = []
                for start, packed, size in frame_bounds(bytes(view[-min(len(view), 1 << 20) :])):
                    for fields, block in parse(unpack.decompress(view[start : start + packed], size)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        if fields["warc-type"] == "revisit":
                            length = int(http.rpartition(b" ")[2])
                            digest, refers = fields["warc-payload-digest"].removeprefix("sha1:"), page_of(fields["warc-refers-to"])
                        else:
                            length, digest, refers = len(payload), hashlib.sha1(payload).hexdigest(), None
                        found.append((page_of(fields["warc-record-id"]), length, digest, fields["warc-type"], refers))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(f"{folder}/bundles")
    return bundles.select("content").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives and return what the archives hold."""
    archives = run_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives)
