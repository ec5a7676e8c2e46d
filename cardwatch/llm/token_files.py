"""Token files: encoded documents as compressed byte planes.

A token file set is a folder with two Parquet tables.

``chunks``: one row per chunk of whole documents, in order.  The ids of a
chunk are cut into blocks of 4,096 (the last one padded with zeros), each
block is transposed so that equal bytes of its little-endian 32-bit ids lie
together, and each of the four byte planes is compressed with zstandard.  The
upper planes are nearly constant and almost vanish.

``index``: for each chunk its position among all ids and its first and last
document, so that a reader finds a position without opening other chunks.

Documents lie in ascending ``doc_id`` order over the whole set, each followed
by an end id.  Spark's writer commits whole tasks, so a lost executor leaves
neither gaps nor repeats.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from cardwatch.llm import scratch

END_ID = 0
BLOCK_IDS = 4096
CHUNK_IDS = 1 << 16
PLANES = 4
TOKENIZER_FILE = "byte_bpe_50k.json"

CHUNK_SCHEMA = ("shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, "
                "planes array<binary>")
# Byte-level pre-tokenisers always cut between a word and a single space or
# line break that is followed by another word.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
_CACHE_PIECES = 600_000
_JOINED_PIECES = 512
# Marks after a letter or digit, up to the end of a piece, are cut off as one.
_MARKS = ".,;:!?*#$%&"


@lru_cache(maxsize=2)
def _encoder(model: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The tokenizer, the bytes that each id stands for, and the known pieces."""
    # Spark runs a task per core, so more threads would only get in each other's way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(model)
    vocab = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder()
    widths = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
    for token, i in vocab.items():  # a byte-level token has a character for each byte
        widths[i] = len(token.encode() if i in added else token)
    return tokenizer, widths, {}


def _pieces(text: str) -> list[str]:
    """A text cut where the tokenizer cuts anyway."""
    if "\0" in text or " ".join(text.split()) != text.replace("\n", " "):
        return _CUT.split(text)
    # Single spaces and line breaks only: plain replacements do the same faster.
    return text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")


def _stem(piece: str) -> str:
    """The piece without closing marks, if these are tokens of their own."""
    stem = piece.rstrip(_MARKS)
    return stem if stem[-1:].isalnum() else piece


def _learn(pieces: list[str], tokenizer: Tokenizer, widths: np.ndarray, known: dict[str, bytes]) -> None:
    """Encodes pieces joined into longer texts, which takes half the time.

    The bytes that the ids stand for tell where a piece ends.  Pieces that might
    melt into their neighbours are encoded alone.
    """
    alone, joined = [], []
    for piece in pieces:
        apart = piece[0] in " \n" and not piece[1:2].isspace() and not piece[-1].isspace()
        (joined if apart else alone).append(piece)
    groups = [joined[i:i + _JOINED_PIECES] for i in range(0, len(joined), _JOINED_PIECES)]
    for group, coded in zip(groups, tokenizer.encode_batch_fast(list(map("".join, groups)), add_special_tokens=False)):
        ids = np.array(coded.ids, dtype="<u4")
        reached = np.cumsum(widths[ids])
        wanted = np.cumsum([len(piece.encode()) for piece in group])
        ends = np.searchsorted(reached, wanted)
        if reached[-1] != wanted[-1] or (reached[ends] != wanted).any():
            alone += group  # not a byte-level tokenizer
            continue
        packed, start = ids.tobytes(), 0
        for piece, end in zip(group, (4 * ends + 4).tolist()):
            known[piece] = packed[start:end]
            start = end
    for piece, coded in zip(alone, tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
        known[piece] = np.array(coded.ids, dtype="<u4").tobytes()


def encode(texts: list[str], model: str) -> list[bytes]:
    """The ids of each text as little-endian 32-bit integers.

    Texts are encoded piece by piece, and each distinct piece only once per
    worker.  A special token spelled out in a text gets its own id.
    """
    tokenizer, widths, known = _encoder(model)
    pieces = [_pieces(text) if text else [] for text in texts]
    found = [list(map(known.get, split)) for split in pieces]
    fresh = {piece for split, ids in zip(pieces, found) if None in ids for piece, x in zip(split, ids) if x is None}
    if len(known) + 2 * len(fresh) > _CACHE_PIECES:
        known.clear()
    stems = {piece: _stem(piece) for piece in fresh}
    parts = set(stems.values()).union(piece[len(stem):] for piece, stem in stems.items() if len(stem) < len(piece))
    _learn(list(parts.difference(known)), tokenizer, widths, known)
    for piece, stem in stems.items():
        if len(stem) < len(piece):
            known[piece] = known[stem] + known[piece[len(stem):]]
    return [b"".join([known[piece] if x is None else x for piece, x in zip(split, ids)] if None in ids else ids)
            for split, ids in zip(pieces, found)]


def to_planes(ids: bytes) -> list[bytes]:
    """Compressed byte planes of packed ids."""
    values = np.frombuffer(ids, dtype=np.uint8).reshape(-1, PLANES)
    padded = np.zeros((-(-len(values) // BLOCK_IDS) * BLOCK_IDS, PLANES), dtype=np.uint8)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, BLOCK_IDS, PLANES)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(blocks[:, :, plane]).tobytes()) for plane in range(PLANES)]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The packed ids of a chunk."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(expand(plane), dtype=np.uint8) for plane in planes]
    return np.stack(columns, axis=1)[:n_ids].tobytes()


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int = END_ID,
                      chunk_ids: int = CHUNK_IDS) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``) into a new token file set.

    ``model`` is the content of a tokenizer's JSON file.  A null or empty
    text is its end id alone.  Rows that repeat a ``doc_id`` are all written,
    next to each other and ordered by text; a null ``doc_id`` comes first.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, doc_ids, parts = 0, [], []

        def chunk() -> pa.RecordBatch:
            ids = b"".join(parts)
            return pa.RecordBatch.from_pylist([{
                "chunk": done, "n_ids": len(ids) // 4, "doc_ids": doc_ids,
                "lengths": [len(p) // 4 for p in parts], "planes": to_planes(ids)}], schema=_arrow_schema())

        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                coded = encode([t or "" for t in rows.column("text").to_pylist()], shared.value)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), coded):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= chunk_ids:
                        yield chunk()
                        done, doc_ids, parts, held = done + 1, [], [], 0
        if parts:
            yield chunk()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    packed = ordered.mapInArrow(chunks, CHUNK_SCHEMA.removeprefix("shard int, "))
    (packed.select(F.spark_partition_id().alias("shard"), "*")
     .write.option("compression", "uncompressed").parquet(f"{folder}/chunks"))
    _write_index(spark, folder)


def _arrow_schema() -> pa.Schema:
    return pa.schema([("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])


def _write_index(spark: SparkSession, folder: str) -> None:
    """Positions of all chunks, from their counts alone."""
    chunks = spark.read.parquet(f"{folder}/chunks").select(
        "shard", "chunk", "n_ids", F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    (chunks.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(shards, "shard")
     .select("shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("start"), "n_ids", "first_doc", "last_doc")
     .write.parquet(f"{folder}/index"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its chunk and its position inside that."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = from_planes(chunk["planes"], chunk["n_ids"])
                ends = np.cumsum(chunk["lengths"])
                starts = ends - chunk["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk["shard"]] * n, pa.int32()), pa.array([chunk["chunk"]] * n, pa.int32()),
                    pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["shard", "chunk", "doc_id", "inside", "n_tokens", "ids"])

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{folder}/chunks")
    return chunks.mapInArrow(documents, "shard int, chunk int, doc_id long, inside long, n_tokens long, ids binary")


def _placed(documents: DataFrame, folder: str) -> DataFrame:
    """Replaces the position inside a chunk by ``start``, that in the set."""
    index = documents.sparkSession.read.parquet(f"{folder}/index").select("shard", "chunk", F.col("start").alias("_first"))
    return (documents.join(index, ["shard", "chunk"]).withColumn("start", F.col("_first") + F.col("inside"))
            .drop("shard", "chunk", "inside", "_first"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids before
    it), ``n_tokens`` and ``ids`` as packed little-endian 32-bit integers."""
    return _placed(_documents(spark, folder), folder).select("doc_id", "start", "n_tokens", "ids")


def tokenizer_model(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file in ``folder`` (default: the folder
    named by the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def encoded_digest(docs: DataFrame) -> DataFrame:
    """Encodes ``docs`` into token files and summarises what they hold, read
    back: position, length and checksum of each document's ids."""
    folder = scratch.new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_model())
    # The checksum replaces the ids before rows meet the index.
    sums = _documents(docs.sparkSession, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return _placed(sums, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all ``documents``, read back."""
    return encoded_digest(spark.read.parquet(f"{tables_dir}/documents.parquet"))
