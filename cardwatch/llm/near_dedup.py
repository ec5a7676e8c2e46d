"""Near-duplicate documents by an inverted join over MinHash coordinates.

Two documents are linked if the Jaccard similarity of their word-shingle sets
reaches a threshold.

1. Every document gets its set size, a fingerprint of the set and a MinHash
   signature.  Equal sets become one class; only its smallest document goes on.
2. Classes are posted under each coordinate and value of their signature.
   Linked pairs agree in many coordinates, so lists with one class are
   skipped, a class with too few shared coordinates is finished, and of the
   rest only a prefix is used: the rarest, as long as two linked classes must
   still meet in one of them.  Passages that many documents share lie in the
   longest lists and so fall away.
3. The lists of one group of copies name much the same classes.  Each list
   elects its most central class, and lists with the same one are merged.
4. A merged list is compared in blocks of bounded size: collisions of the
   signatures are counted, pairs above the match threshold are confirmed on
   the full sets, and only links that connect something new are returned.

Pairs are never rows.  A group of ``n`` different near copies costs its
shingles times ``n / block`` in shuffle and the comparisons inside blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardwatch.llm import scratch
from cardwatch.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair with similarity 0.8 agrees in fewer than 12 of 32 coordinates once in
# some ten million cases; one with 0.85 even less often.
COORDINATES = 32
MATCHES = 12
BLOCK_SHINGLES = 1 << 17
# Comparing takes memory with the square of a block's documents, too.
BLOCK_DOCUMENTS = 2000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, with A-Z as a-z."""
    chars = np.frombuffer(data, dtype=np.uint8)
    inside = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    lower = np.where((chars >= 65) & (chars <= 90), chars + 32, chars).astype(np.uint64)
    # Each character is mixed with its place in the word; a word's hash is the
    # mixed sum, with its length.
    word = np.maximum(np.cumsum(edges[:-1] == 1) - 1, 0)
    place = (np.arange(len(chars)) - starts[word]).astype(np.uint64)
    spread = np.where(inside, _mixed(lower + (place << np.uint64(8)) + _ODD), np.uint64(0))
    return _mixed(np.add.reduceat(spread, starts) + (ends - starts).astype(np.uint64) * _ODD)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct hashed shingles of ``size`` words in ascending order; a
    shorter text is one shingle, one without words has none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        total = _mixed(total * _ODD + words[k:k + n])
    return np.unique(total)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value of each of ``coordinates`` hash functions."""
    rng = np.random.default_rng(7)
    salts = rng.integers(0, 1 << 63, coordinates, dtype=np.uint64)
    lowest = np.full(coordinates, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        values = (part[None, :] ^ salts[:, None]) * _MIX[0]
        values = (values ^ (values >> np.uint64(32))) * _MIX[1]
        lowest = np.minimum(lowest, values.min(axis=1))
    return lowest


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def document_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``print`` (a 128-bit fingerprint of the
    set) and ``coords`` (the signature, each value tied to its place)."""
    places = np.arange(COORDINATES, dtype=np.uint64) * _ODD

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, coords = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                if len(shingles):
                    a, b = np.add.reduce(_mixed(shingles + _ODD)), np.add.reduce(_mixed(shingles ^ _MIX[1]))
                    prints.append(np.array([a, b]).tobytes())
                    coords.append(_signed(_mixed(signature(shingles, COORDINATES) + places)))
                else:
                    prints.append(None)
                    coords.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(coords, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print", "coords"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        facts, "doc_id long, n_shingles long, print binary, coords array<long>")


def merged_lists(classes: DataFrame) -> DataFrame:
    """The classes to compare with each other: ``hub``, ``doc_id``,
    ``n_shingles``, ``coords``."""
    posted = classes.select("doc_id", F.explode("coords").alias("coord"))
    shared = posted.groupBy("coord").agg(F.count("*").alias("n")).filter("n > 1")
    prefix = (
        posted.join(shared, "coord").groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coord"))).alias("lists"))
        .filter(F.size("lists") >= MATCHES)
        .withColumn("rank", F.aggregate("lists", F.lit(0).cast("long"), lambda total, x: total + x["n"]))
        .select("doc_id", "rank", F.explode(F.slice(F.col("lists"), F.lit(1), F.size("lists") - (MATCHES - 1))).alias("list"))
        .select("doc_id", "rank", F.col("list.coord").alias("coord"))
    )
    prefix = scratch.written(prefix, "near-prefix")
    hubs = prefix.groupBy("coord").agg(
        F.max(F.struct("rank", (-F.col("doc_id")).alias("id"))).alias("top"), F.count("*").alias("n")).filter("n > 1")
    members = prefix.join(hubs, "coord").select((-F.col("top.id")).alias("hub"), "doc_id").distinct()
    return members.join(classes.select("doc_id", "n_shingles", "coords"), "doc_id")


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Deals each merged list into blocks of bounded size and names, for each
    row, the pairs of blocks in which it takes part."""
    sizes = members.groupBy("hub").agg(F.sum("n_shingles").alias("_sum"), F.count("*").alias("_n")).filter("_n > 1")
    parts = F.ceil(F.greatest(F.col("_sum") / block_shingles, F.col("_n") / BLOCK_DOCUMENTS)).cast("int")
    return (
        members.join(sizes, "hub").withColumn("_parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("_parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "coords")
    )


def _links_within(ids: np.ndarray, parts: np.ndarray, coords: np.ndarray, sets: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Links between the rows of a block pair that connect them as all links
    would: pairs of the two parts, or all pairs if there is one part."""
    n = len(ids)
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    matches = np.zeros((n, n), dtype=np.uint8)
    for k in range(coords.shape[1]):
        matches += coords[:, k, None] == coords[None, :, k]
    near = np.triu(matches >= MATCHES, 1)
    if parts.min() != parts.max():
        near &= parts[:, None] != parts[None, :]
    rows = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if not len(rows):
        return []
    common = _intersections([sets[r] for r in rows])
    sizes = np.array([len(sets[r]) for r in rows])
    union = sizes[:, None] + sizes[None, :] - common
    linked = near[np.ix_(rows, rows)] & (100 * common >= percent * union)
    links = []
    for a, b in np.argwhere(linked):
        x, y = find(rows[a]), find(rows[b])
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((int(ids[rows[a]]), int(ids[rows[b]])))
    return links


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, exactly."""
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[codes] > 1
    columns = (np.cumsum(counts > 1) - 1)[codes[shared]]
    owners = owners[shared]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 2048
    cuts = np.searchsorted(columns, np.arange(0, (columns[-1] + 1 if len(columns) else 0) + width, width))
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            held = np.zeros((len(sets), width), dtype=np.float32)
            held[owners[start:end], columns[start:end] - k * width] = 1
            common += held @ held.T
    return common.astype(np.int64)


def near_links(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int,
               block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links ``(a, b)`` that connect the classes as all their links would."""
    members = scratch.written(merged_lists(classes), "near-members")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members.select("doc_id").distinct(), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text")],
                                                  pa.binary())], names=["doc_id", "shingles"])

    full = scratch.written(texts.mapInArrow(sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "near-sets")
    key = ["hub", "low", "high"]
    dealt = (_blocks(members, block_shingles).join(full, "doc_id")
             .repartition(*key).sortWithinPartitions(*key))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[tuple]) -> list[tuple[int, int]]:
            if len(rows) < 2:
                return []
            return _links_within(
                np.array([r[4] for r in rows]), np.array([r[3] for r in rows]), np.array([r[5] for r in rows]),
                [np.frombuffer(r[6], np.uint64) for r in rows], percent)

        held, current = [], None
        for batch in batches:
            found = []
            for row in zip(*[batch.column(c).to_pylist() for c in (*key, "part", "doc_id", "coords", "shingles")]):
                if row[:3] != current:
                    found += links(held)
                    held, current = [], row[:3]
                held.append(row)
            yield _link_batch(found)
        yield _link_batch(links(held))

    return dealt.mapInArrow(compare, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate component of each document of ``docs`` (``doc_id``,
    ``text``): ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, itself included) and ``kept``, true for
    that smallest one.

    Words are runs of characters other than ASCII white space, compared with
    A-Z in lower case; texts of fewer words than a shingle are one shingle.
    A null or wordless text is linked with nothing.  Rows that repeat a
    ``doc_id`` come back each with the component of its own text, and rows
    without one are left out.
    """
    percent = round(100 * similarity)
    docs = docs.filter("doc_id is not null")
    facts = scratch.written(document_sets(docs, shingle_words), "near-facts")
    equal = facts.filter("print is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    classes = scratch.written(
        facts.join(equal, [facts["print"] == equal["print"], facts["doc_id"] == equal["first"]])
        .select("doc_id", "n_shingles", "coords").dropDuplicates(["doc_id", "coords"]), "near-classes")
    components = connected_components(near_links(docs, classes, shingle_words, percent))
    named = equal.join(components, equal["first"] == components["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return (facts.join(named, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all ``documents`` over 3-word shingles at 85 %."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=3, similarity=0.85)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one
    with the smallest ``doc_id``, once even if its row is repeated.  Rows
    without a ``doc_id`` stay."""
    gone = near_duplicates(docs, **options).filter("not kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti")
    return left.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.filter("doc_id is null"))
