"""Ranked lexical search: the best documents for each item of a query set.

A score is the inner product of a query's term counts with a document's
impacts, one per term, times the term's weight.  Scores are integers.

1. One pass over the texts counts the terms that occur in queries.
2. Documents are sorted by the length of their impact vectors and read in
   buckets, the longest first.  A sample of the longest gives every query a
   first threshold: the score its results must reach.
3. No score exceeds the product of both lengths, so a query skips the buckets
   whose vectors are too short.
4. Within a bucket, the largest impact of each term bounds what the term can
   add.  Terms that cannot reach the threshold together make no candidates;
   candidates whose other terms cannot make up for the rest are dropped.
5. What is left gets its exact score, and raises the threshold.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardwatch.llm import scratch

TOP = 10
# Saturation and length normalisation of impacts, in parts of 1,000 and 100.
SATURATION, LENGTH_PERCENT = 8, 75
BLOCK_CHARS = 4_000_000
FIRST_SHARE = 0.02
_MARGIN = 1 + 1e-9

# Letters and digits of ASCII and everything beyond it are parts of terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Queries(NamedTuple):
    """A block of queries over numbered terms."""
    items: list
    vocabulary: dict[bytes, int]
    counts: list[dict[int, int]]


class Corpus(NamedTuple):
    """What scores need to know of all documents."""
    n_docs: int
    n_terms: int
    weights: np.ndarray  # per numbered term


def query_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Queries]:
    """The rows of ``items`` (``item_id``, ``text``) in blocks that fit every
    task; the texts of a repeated ``item_id`` are one query."""
    items = items.select("item_id", "text").filter("item_id is not null").distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = size // block_chars + 1
    for block in range(n_blocks):
        texts: dict = {}
        for row in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            texts.setdefault(row.item_id, Counter()).update(terms(row.text))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*texts.values())))}
        if vocabulary:
            yield Queries(list(texts), vocabulary, [{vocabulary[t]: n for t, n in c.items()} for c in texts.values()])


def counted_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (its terms, with repeats), and the numbers ``ids`` and
    counts ``times`` of those in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ids, times = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                known = np.array([k for k in map(number, found) if k is not None], np.int32)
                held, n = np.unique(known, return_counts=True)
                lengths.append(len(found))
                ids.append(held)
                times.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], names=["doc_id", "n", "ids", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, ids array<int>, times array<long>").filter("n > 0")


def corpus_facts(counted: DataFrame, n_terms: int) -> Corpus:
    """Counts over all documents; one row per term of the queries comes back."""
    n_docs, total = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(n_terms)
    for row in counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect():
        holding[row.id] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    return Corpus(n_docs, total or 0, weights)


def impacts(corpus: Corpus, n: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What each term adds to a score, before its weight: more for repeats,
    less in documents longer than the average."""
    length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * n * corpus.n_docs) // corpus.n_terms
    return (1_000_000_000 * times) // (1000 * times + SATURATION * length)


def _flat(batch: pa.RecordBatch, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a batch as edges, terms and impacts."""
    sizes = np.diff(batch.column("ids").offsets.to_numpy())
    n = np.repeat(batch.column("n").to_numpy(), sizes)
    return (np.concatenate(([0], np.cumsum(sizes))), batch.column("ids").flatten().to_numpy(),
            impacts(corpus, n, batch.column("times").flatten().to_numpy()))


def sorted_by_length(counted: DataFrame, corpus: Corpus) -> DataFrame:
    """Adds ``length``, that of the impact vector, and sorts by it.

    Impacts are measured with the root of the term's weight, and queries with
    the other root, so that frequent words lengthen neither."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, ids, value = _flat(batch, corpus)
            squares = corpus.weights[ids] * value.astype(float) ** 2
            length = np.sqrt(np.add.reduceat(squares, edges[:-1])) if len(ids) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], names=[*batch.schema.names, "length"])

    measured = counted.filter(F.size("ids") > 0).mapInArrow(
        measure, "doc_id long, n long, ids array<int>, times array<long>, length double")
    # Copies are equally long; their ids keep them from landing in one task.
    order = (F.desc("length"), F.col("doc_id"))
    return measured.repartitionByRange(*order).sortWithinPartitions(*order)


class Bucket:
    """Documents of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        self.doc_ids, self.lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.edges, self.ids, self.values = _flat(batch, corpus)
        order = np.argsort(self.ids, kind="stable")
        self.owners = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.edges))[order]
        self.posted = self.values[order]
        self.lists = np.searchsorted(self.ids[order], np.arange(len(corpus.weights) + 1))
        self.largest = np.zeros(len(corpus.weights), np.int64)
        held = np.flatnonzero(np.diff(self.lists))
        self.largest[held] = np.maximum.reduceat(self.posted, self.lists[held])

    def candidates(self, query: np.ndarray, gains: np.ndarray, roots: np.ndarray, threshold: int) -> np.ndarray:
        """Documents whose score may reach ``threshold``; ``gains`` is what one
        unit of impact of each term of ``query`` adds."""
        bounds = gains * self.largest[query]
        order = np.argsort(-bounds, kind="stable")
        query, gains, roots, bounds = query[order], gains[order], roots[order], bounds[order]
        rest = np.cumsum(bounds[::-1])[::-1]  # what a term and those after it can add
        focus = int(np.count_nonzero((rest >= max(threshold, 1)) & (bounds > 0)))
        if not focus:
            return np.empty(0, np.int64)
        lists = [slice(self.lists[t], self.lists[t + 1]) for t in query[:focus]]
        partial = np.bincount(
            np.concatenate([self.owners[s] for s in lists]),
            weights=np.concatenate([self.posted[s] * float(g) for s, g in zip(lists, gains)]), minlength=len(self.doc_ids))
        other = math.sqrt((roots[focus:] ** 2).sum()) * self.lengths
        reachable = partial + np.minimum(other, float(bounds[focus:].sum()))
        return np.flatnonzero((partial > 0) & (reachable * _MARGIN >= threshold))

    def scores(self, docs: np.ndarray, gain_of: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``gain_of`` has all terms."""
        sizes = self.edges[docs + 1] - self.edges[docs]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.edges[docs] - starts, sizes)
        return np.add.reduceat(gain_of[self.ids[at]] * self.values[at], starts)


def best_in_task(sorted_docs: DataFrame, queries: Queries, corpus: Corpus, thresholds: np.ndarray, top: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of up to ``top`` documents per query
    and task, among them all of the overall best."""
    shared = sorted_docs.sparkSession.sparkContext.broadcast((queries.counts, corpus, thresholds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, corpus, least = shared.value
        least = least.copy()
        prepared = []
        for count in counts:
            ids, times = np.array(list(count), np.int64), np.array(list(count.values()), np.int64)
            roots = np.sqrt(corpus.weights[ids]) * times
            prepared.append((ids, times * corpus.weights[ids], roots, math.sqrt((roots ** 2).sum())))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in counts]
        gain_of = np.zeros(len(corpus.weights), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = Bucket(batch, corpus)
            longest = bucket.lengths.max() * _MARGIN
            for q, (ids, gains, roots, length) in enumerate(prepared):
                if length * longest < least[q]:
                    continue
                found = bucket.candidates(ids, gains, roots, least[q])
                if not len(found):
                    continue
                gain_of[ids] = gains
                scores = np.concatenate((best[q][1], bucket.scores(found, gain_of)))
                gain_of[ids] = 0
                docs = np.concatenate((best[q][0], bucket.doc_ids[found]))
                order = np.lexsort((docs, -scores))[:top]
                order = order[scores[order] >= max(least[q], 1)]
                best[q] = docs[order], scores[order]
                if len(order) == top:
                    least[q] = max(least[q], scores[order[-1]])
        sizes = [len(docs) for docs, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()), pa.array(np.concatenate([d for d, _ in best])),
             pa.array(np.concatenate([s for _, s in best]))], names=["query", "doc_id", "score"])

    return sorted_docs.mapInArrow(search, "query int, doc_id long, score long")


def _ranked(found: DataFrame, key: str, top: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _block_results(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    counted = scratch.written(counted_terms(docs, queries.vocabulary), "search-terms")
    corpus = corpus_facts(counted, len(queries.vocabulary))
    ordered = scratch.written(sorted_by_length(counted, corpus), "search-sorted")
    thresholds = np.zeros(len(queries.items), np.int64)
    cut = ordered.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0]
    if cut is not None:
        first = _ranked(best_in_task(ordered.filter(F.col("length") >= cut), queries, corpus, thresholds, top), "query", top)
        for row in first.filter(F.col("rank") == top).collect():
            thresholds[row["query"]] = row.score
    found = _ranked(best_in_task(ordered, queries, corpus, thresholds, top), "query", top)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.items)), "query int, item_id long")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each row of
    ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``, with equal scores in order of ``doc_id``.

    Only scores above 0 count, so a null or empty item, or an empty table, has
    no results.  Texts of any length are read whole.  Rows that repeat a
    ``doc_id`` are ranked one by one and rows without one are left out; repeated
    rows of ``items`` count once, and different texts of one ``item_id`` are one
    query.  Other columns are not used.
    """
    docs = docs.filter("doc_id is not null")
    found = [_block_results(docs, queries, top) for queries in query_blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each row of ``benchmark``."""
    table = lambda name, key: spark.read.parquet(f"{tables_dir}/{name}.parquet").select(key, "text")
    return search(table("documents", "doc_id"), table("benchmark", "item_id"))
