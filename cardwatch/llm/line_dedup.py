"""Removing lines that repeat across documents.

What has been seen is held as sorted runs of line hashes: each run is a table
of ``(hash, number of documents, largest document)``, sorted by hash.  A new
batch of documents adds one run at level 0; when a level holds ``fanout``
runs they are merged into one run of the next level, so ``n`` batches leave
about ``fanout * log(n)`` runs and every hash is rewritten ``log(n)`` times.
Cleaning a batch is one merge join of its line hashes against the runs.

Only hashes and document ids are shuffled by line; a line shared by a third
of all documents is one row of a run, and the join splits its other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.llm import scratch, text

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return text.ascii_lower(text.trim_spaces(line))


def _lines(column: Column) -> Column:
    return F.split(F.coalesce(column, F.lit("")), "\n")


def _marks(lines: Column, min_chars: int) -> Column:
    """Per line the hash of its key, or null if the key is too short."""
    return F.transform(F.transform(lines, line_key), lambda key: F.when(
        F.char_length(key) >= min_chars, text.wide_hash(key)))


class LineRuns:
    """The sorted runs of all documents added so far."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("line")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc")))

    def add(self, postings: DataFrame) -> None:
        """Adds a batch of ``(doc_id, line)`` rows, one per document and line."""
        run = postings.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        level = 0
        self.levels[0].append(scratch.written(run.sortWithinPartitions("line"), "line-run-0"))
        while len(self.levels[level]) >= self.fanout:
            merged = self._merge(self.levels[level]).sortWithinPartitions("line")
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(scratch.written(merged, f"line-run-{level}"))

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._merge(runs)
        return merged.filter(F.col("n_docs") >= min_docs)

    def seen_before(self, postings: DataFrame, min_docs: int) -> DataFrame:
        """The rows of a batch that the merge with the runs takes out: all
        but those of the largest document holding the line."""
        return (postings.join(self.repeated(min_docs), "line")
                .filter(F.col("doc_id") < F.col("top_doc")).select(*postings.columns))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """Drops repeated lines from ``docs`` (``doc_id``, ``text``).

    A line's key is the line without white space at its ends, with A-Z in
    lower case.  A key of at least ``min_chars`` characters found in at least
    ``min_docs`` documents loses all its lines except in the largest
    ``doc_id`` that holds it.  The rows come back with ``text`` cleaned and
    with ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line.  Rows without a ``doc_id`` are
    kept as they are and count for nothing.  Rows that repeat a ``doc_id``
    count as one document.  A text may have any number of lines.  An empty
    table stays empty.  Other columns pass through; columns named like the two
    counts are replaced.
    """
    spark = docs.sparkSession
    version = F.xxhash64("text")  # tells rows that repeat a doc_id apart
    postings = (
        docs.filter("doc_id is not null")
        .select("doc_id", version.alias("version"), _marks(_lines(F.col("text")), min_chars).alias("marks"))
        .select("doc_id", "version", F.posexplode("marks").alias("place", "line"))
        .filter("line is not null").withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
    )
    postings = scratch.written(postings, "line-postings", "batch")
    runs = LineRuns(spark, fanout)
    for batch in range(batches):
        runs.add(postings.filter(F.col("batch") == batch).select("doc_id", "line").distinct())
    gone = (runs.seen_before(postings, min_docs)
            .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(F.collect_set("place").alias("_gone")))

    def without(lines: Column) -> Column:
        """The lines left, by their places."""
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.struct(F.size(lines).alias("n"), F.when(F.col("_gone").isNull(), lines).otherwise(
            F.transform(left, lambda place: F.get(lines, place))).alias("kept"))

    found = docs.join(gone, (F.col("doc_id") == F.col("_doc")) & (version == F.col("_version")), "left")
    return (found.withColumn("_lines", text.bind(_lines(F.col("text")), without))
            .withColumn("n_lines", F.col("_lines.n").cast("long"))
            .withColumn("n_dropped", (F.col("n_lines") - F.size("_lines.kept")).cast("long"))
            .withColumn("text", F.array_join("_lines.kept", "\n"))
            .drop("_doc", "_version", "_gone", "_lines"))


def line_dedup_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line de-duplication of ``documents``: counts and a digest of each
    remaining text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
