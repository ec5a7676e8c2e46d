"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A document's fingerprint has a bit set where more than half of the hashes of
its shingles have it.  Fingerprints that differ in at most ``radius`` of 64 bits
are linked, and linked documents form components.

1. Equal fingerprints become one row.
2. Each is posted under every choice of ``pieces - radius`` out of ``pieces``
   equal cuts of its bits.  Two fingerprints within the radius differ in at
   most ``radius`` cuts, so they meet in a posting list; none is missed.
3. A list is held as bit planes: word ``w`` of plane ``b`` has bit ``b`` of 64
   fingerprints.  One exclusive-or compares a fingerprint's bit with 64 others,
   and carry-save counters add up 64 distances at once.  A word is abandoned as
   soon as all of its 64 distances exceed the radius, and skipped if its
   fingerprints are connected to the one at hand already.
4. Only links that connect something new leave a task.  Lists too long for one
   task are dealt into blocks, and all pairs of blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import scratch
from cardwatch.llm.components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64
BLOCK = 1 << 15
# Lists of about this length are cheap to compare; more cuts make them shorter.
LIST_LENGTH = 512
_HASHES_AT_ONCE = 1 << 16
_WORDS_AT_ONCE = 1 << 16
_ALL = np.uint64((1 << 64) - 1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number; zero without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, _HASHES_AT_ONCE):
        part = zip(starts[k:k + _HASHES_AT_ONCE].tolist(), ends[k:k + _HASHES_AT_ONCE].tolist())
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in part], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, print long")


def piece_masks(n_prints: int, radius: int = RADIUS) -> list[int]:
    """Masks of the bits that two linked fingerprints may share.

    With more cuts a fingerprint has more postings and each list is shorter;
    every number of cuts finds all links."""
    for pieces in range(radius + 1, 2 * radius + 1):
        if n_prints >> (BITS // pieces * (pieces - radius)) <= LIST_LENGTH:
            break
    edges = [BITS * k // pieces for k in range(pieces + 1)]
    cuts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(cuts, pieces - radius)]


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row per bit; lane ``i`` of its words belongs to fingerprint ``i``."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_lanes(planes: np.ndarray, prints: np.ndarray, words: np.ndarray,
                radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Compares ``prints[i]`` with the 64 lanes of word ``words[i]``.

    Returns which pairs have lanes within ``radius`` (7 at most), and these
    lanes as set bits.  The counters start so that they overflow at the first
    distance beyond the radius.
    """
    left = np.arange(len(words))
    ones, twos, fours = (np.full(len(words), _ALL if (7 - radius) >> k & 1 else 0, np.uint64) for k in range(3))
    over = np.zeros(len(words), np.uint64)
    for bit in range(BITS):
        differs = planes[bit, words] ^ (np.uint64(0) - (prints >> np.uint64(bit) & np.uint64(1)))
        carry = ones & differs
        ones ^= differs
        differs = twos & carry
        twos ^= carry
        over |= fours & differs
        fours ^= differs
        if bit % 8 == 7:
            open_ = over != _ALL
            if not open_.all():
                left, words, prints, over, ones, twos, fours = (
                    a[open_] for a in (left, words, prints, over, ones, twos, fours))
                if not len(left):
                    break
    return left, ~over


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connects rows ``a`` with rows ``b``; a root is the smallest row."""
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root[:] = above
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def connected_rows(prints: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each row the smallest one it is connected with, if row ``i`` is
    compared with those up to ``ends[i]``."""
    planes, rows = bit_planes(prints), np.arange(len(prints))
    root = rows.copy()
    first = rows // BITS
    n_words = (ends - 1) // BITS - first + 1
    cuts = np.searchsorted(np.cumsum(n_words), np.arange(_WORDS_AT_ONCE, n_words.sum() + _WORDS_AT_ONCE, _WORDS_AT_ONCE))
    for start, end in zip([0, *(cuts + 1)], [*(cuts + 1), len(rows)]):
        times = n_words[start:end]
        if not len(times):
            continue
        row = np.repeat(rows[start:end], times)
        word = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        lanes = np.concatenate([root, np.full(planes.shape[1] * BITS - len(root), root[-1])]).reshape(-1, BITS)
        common = np.where((lanes == lanes[:, :1]).all(axis=1), lanes[:, 0], -1)
        new = common[word] != root[row]
        row, word = row[new], word[new]
        left, close = close_lanes(planes, prints[row], word, radius)
        pair, lane = np.nonzero(np.unpackbits(close.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = row[left[pair]], word[left[pair]] * BITS + lane
        real = b < len(rows)
        _join(root, a[real], b[real])
    return root


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect distinct ``print`` values as all pairs
    within ``radius`` bits would."""
    masks = piece_masks(prints.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(k).alias("cut"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)
    ])).alias("list")).select("print", "list.*")
    long_lists = posted.groupBy("cut", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > block)
    parts = F.coalesce(F.ceil(F.col("n") / (block // 2)), F.lit(1)).cast("int")
    key = ["cut", "bits", "low", "high"]
    # Blocks of one list meet in pairs; a block alone is part of such a pair.
    dealt = (
        posted.join(long_lists, ["cut", "bits"], "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("parts = 1 or part <> other")
        .select("cut", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "print")
        .repartition(*key).sortWithinPartitions(*key)
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64) for _ in (*key, "print")]

        def compared(columns: list[np.ndarray]) -> pa.RecordBatch:
            changes = np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)
            edges = np.concatenate((np.flatnonzero(changes) + 1, [len(columns[0])]))
            ends = np.repeat(edges, np.diff(np.concatenate(([0], edges))))
            values = columns[-1]
            root = connected_rows(values.view(np.uint64), ends, radius)
            new = values != values[root]
            return pa.RecordBatch.from_arrays([pa.array(values[new]), pa.array(values[root][new])], names=["a", "b"])

        for batch in batches:
            held = [np.concatenate((h, batch.column(c).to_numpy().astype(np.int64))) for h, c in zip(held, (*key, "print"))]
            if len(held[0]) >= block:
                # The last list may go on in the next batch.
                whole = np.flatnonzero(np.any([c != c[-1] for c in held[:-1]], axis=0))
                if len(whole):
                    cut = whole[-1] + 1
                    yield compared([c[:cut] for c in held])
                    held = [c[cut:] for c in held]
        if len(held[0]):
            yield compared(held)

    return dealt.mapInArrow(links, "a long, b long")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Components of ``docs`` (``doc_id``, ``text``) by their fingerprints:
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links, itself included.

    Null, empty and wordless texts have the fingerprint zero and are linked
    like others.  A text of any length is read whole.  Rows that repeat a
    ``doc_id`` come back each with its own fingerprint; rows without one are
    left out.  Other columns are not used.
    """
    facts = scratch.written(document_fingerprints(docs.filter("doc_id is not null"), shingle_words), "fingerprints")
    classes = scratch.written(facts.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes.select("print"), radius))
    named = classes.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = scratch.written(named.join(lowest, "component").select("print", "component_id"), "fingerprint-components")
    return facts.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every row of ``documents``."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
