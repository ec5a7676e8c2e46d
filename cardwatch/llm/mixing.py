"""Mixing document sources to target weights by weighted fair queueing.

Every copy of a document gets a virtual finish time: the words of its source
up to and including it, in shuffled order, divided by the source's target.
All copies are then ordered by finish time and taken until the budget is
spent, so each source advances in proportion to its target.

Running sums over a whole source or over all copies would each need one task.
Both are therefore taken in two steps: sums of ranges (few rows) are
accumulated first, and rows only within their range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cardwatch.llm import scratch, text

BUDGET_SHARE = 1.5
MAX_REPEATS = 2
WEIGHTS = (3, 1, 2)
RANGES = 4096


def source_targets(sizes: DataFrame, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with ``source_size`` and ``target`` in words.

    Sources in order of their name (null last) weigh ``weights`` in turn and
    share ``budget_share`` of all words.  No target exceeds ``max_repeats``
    times its source; the excess is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight)
               .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size")))
    # Sources reach their cap in order of cap per weight.  For each source, the
    # level is what the others would get per weight if all before it were
    # full; it rises up to the right one and falls after it.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(budget_share) * F.sum("source_size").over(everything)
    return (
        sources.withColumn("_level", (budget - full_before) / open_weight)
        .withColumn("target", F.least("cap", F.max("_level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _ahead_in_source(placed: DataFrame) -> DataFrame:
    """Adds ``before``: the words of the source ahead of each row."""
    part = ["source", "_part"]
    sums = (placed.groupBy(part).agg(F.sum("size").alias("n"))
            .withColumn("_ahead", F.coalesce(F.sum("n").over(
                Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop("n"))
    inside = Window.partitionBy(part).orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in part]
    return (rows.alias("l").join(sums.alias("r"), same)
            .select("l.*", (F.col("_ahead") + F.col("_inside")).alias("before")).drop("_inside"))


def _finish(copy: Column) -> Column:
    """Where a copy stands in the global queue; ties are broken for good."""
    words = copy * F.col("source_size") + F.col("before") + F.col("size")
    time = F.coalesce(F.try_divide(words.cast("double"), F.col("target")), F.lit(0.0))
    return F.struct(time.alias("time"), F.col("_place").alias("place"), F.col("doc_id"), F.col("size"),
                    copy.cast("int").alias("copy"))


def _last_taken(queued: DataFrame, budget: float, max_repeats: int):
    """The finish of the last copy that the budget covers; None if it covers
    all.  Only the range of finish times in which the budget runs out is
    ordered row by row."""
    copies = queued.select(F.explode(F.array(*[_finish(F.lit(c)) for c in range(max_repeats)])).alias("finish"))
    slot = F.floor(F.least(F.col("finish.time"), F.lit(4.0)) * RANGES)
    sums = copies.groupBy(slot.alias("slot")).agg(F.sum("finish.size").alias("n"))
    full = (sums.withColumn("upto", F.sum("n").over(Window.orderBy("slot")))
            .filter(F.col("upto") > budget).orderBy("slot").select("slot", (F.col("upto") - F.col("n")).alias("before")).first())
    if full is None:
        return None
    inside = (copies.filter(slot == full["slot"])
              .withColumn("upto", F.sum("finish.size").over(
                  Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)) + full["before"]))
    # The first copy beyond the budget: everything ahead of it is taken.
    return inside.filter(F.col("upto") > budget).agg(F.min("finish").alias("finish")).first()["finish"]


def fair_mix(docs: DataFrame, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS,
             weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``source``,
    ``text``): ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` (0 to ``max_repeats``) and ``taken`` words.

    Documents are taken whole, so a source ends within about one document of
    its target.  The shuffle depends on ``doc_id`` and ``seed`` alone, so
    reruns agree.  A null source is a source of its own; a null or empty text
    has size 0 and is taken like its neighbours in the queue.  Rows that
    repeat a ``doc_id``, or lack one, are mixed as separate rows.
    """
    sizes = scratch.written(docs.select(
        "doc_id", "source", text.word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_place")), "mix-sizes")
    targets = source_targets(sizes, budget_share, max_repeats, weights)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    placed = sizes.withColumn("_part", F.shiftright("_place", 65 - RANGES.bit_length()))
    queued = scratch.written(
        _ahead_in_source(placed).alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_size", "target"), "mix-queue")
    end = _last_taken(queued, total * budget_share, max_repeats)
    if end is None:
        copies = F.lit(max_repeats)
    else:
        stop = F.struct(*[F.lit(end[k]).cast(kind).alias(k) for k, kind in (
            ("time", "double"), ("place", "long"), ("doc_id", dict(sizes.dtypes)["doc_id"]), ("size", "long"), ("copy", "int"))])
        copies = sum(((_finish(F.lit(c)) < stop).cast("int") for c in range(max_repeats)), F.lit(0))
    return (queued.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as
    :func:`fair_mix` takes it.  Rows that repeat a ``doc_id`` within a source
    are taken as often as the first of them."""
    taken = (fair_mix(docs, **options).groupBy("doc_id", "source").agg(F.max("copies").alias("_copies"))
             .filter("_copies > 0"))
    same = [docs[k].eqNullSafe(taken[k]) for k in ("doc_id", "source")]
    return (docs.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select([docs[c] for c in docs.columns]))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of all ``documents`` takes of each."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return fair_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
