"""Trailing and running statistics over each key's ordered history.

A plain ``Window.partitionBy(card)`` puts a card's whole history in one task;
a card-testing bot can hold a large share of all rows.  Here the history of a
key with very many rows is cut into chunks: spans of time (or of positions), and
where it is busy in a span, parts of it according to the number of rows.  Other
keys are one chunk each, and need nothing below.  Window functions run per
``(key, chunk)``, and rows that need rows of earlier chunks get them from a small
carry table built from per-chunk summaries:

* trailing values: each chunk's last ``m`` values; a chunk's carry is the last
  ``m`` values of the chunks before it (at most ``m`` chunks back, since every
  chunk holds at least one row).  Only the first ``m`` rows of a chunk use it.
* running sums: each chunk's count, sum and sum of squares, summed over the
  chunks before it.

A history that began before the rows at hand is passed as ``before``: one more
summary per key, ahead of all chunks.  Streams keep it between batches.

Copies of a row sit next to each other in a sorted chunk and are dropped there.
Sums are exact decimals, so statistics do not depend on how rows were split.
With no key the whole table is one series cut into short chunks, which keeps
it parallel; only the per-chunk carry table is ordered as one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.time_units import MICROS

ORDER = ("ts", "seq")
DEC = "decimal(38,0)"
CHUNK_ROWS = 100_000
# The list of busy keys is sent to all tasks up to this many rows.
MAX_BROADCAST_ROWS = 100_000
BEFORE_ALL = -(1 << 62)


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them if it is shorter)."""
    size = F.size(arr)
    return F.when(size <= n, arr).otherwise(F.slice(arr, size - F.lit(n) + 1, F.lit(n)))


def split_busy(df: DataFrame, keys: Sequence[str], span: int, order: Sequence[str] = ORDER,
               chunk_rows: int | None = None) -> DataFrame:
    """The rows with their ``_chunk``, or as they are if every key is a single one.

    Done once ahead of several steps over the same order, which find the column.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    at, width = F.col(order[0]), span
    if isinstance(df.schema[order[0]].dataType, T.TimestampType):
        at, width = F.unix_micros(order[0]), span * MICROS
    start = at - F.pmod(at, F.lit(width))
    many = F.count("*") > chunk_rows
    few = lambda table: F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
    counted = df
    if keys:
        busy = df.groupBy(*keys).agg(many.alias("_many")).filter("_many").select(*keys)
        if busy.isEmpty():
            return df
        counted = df.join(few(busy), [*keys], "left_semi")
    part = F.when(many, F.greatest(F.lit(1), F.floor(width * chunk_rows / (2 * F.count("*"))))).otherwise(width)
    parts = counted.groupBy(*keys, start.alias("_chunk")).agg(part.alias("_part"))
    if not keys:
        parts = parts.filter(F.col("_part") < width)
    rows = df.withColumn("_chunk", start).join(few(parts), [*keys, "_chunk"], "left")
    whole = F.lit(0).cast("bigint") if keys else F.col("_chunk")
    return rows.withColumn("_chunk", F.coalesce(at - F.pmod(at - F.col("_chunk"), F.col("_part")), whole)).drop("_part")


def in_chunks(df: DataFrame, keys: Sequence[str], span: int, order: Sequence[str] = ORDER,
              chunk_rows: int | None = None) -> DataFrame:
    """Adds ``_chunk``, which rises with ``order`` within a key.

    A key with up to ``chunk_rows`` rows is one chunk.  Of others, and if there
    is no key, a chunk is ``span`` seconds, or positions if the order is a number.
    Where that has over ``chunk_rows`` rows, it is cut into equal parts that hold
    half as many on average.  These cases are counted first, from the key and
    order columns alone, and are few.
    """
    rows = split_busy(df, keys, span, order, chunk_rows)
    return rows if "_chunk" in rows.columns else rows.withColumn("_chunk", F.lit(0).cast("bigint"))


def _sorted_chunks(df: DataFrame, keys: Sequence[str], span: int | None, order: Sequence[str], unique: bool):
    """The rows in chunks, copies dropped, and the columns that tell chunks apart."""
    rows = df if span is None else split_busy(df, keys, span, order)
    place = [*keys, "_chunk"] if "_chunk" in rows.columns else list(keys)
    if not unique:
        w = Window.partitionBy(*place).orderBy(*order)
        rows = rows.withColumn("_same", F.lag(order[-1]).over(w)).filter(
            F.col("_same").isNull() | (F.col("_same") != F.col(order[-1]))).drop("_same")
    return rows, place


def with_preceding_values(df: DataFrame, keys: Sequence[str], value: str, m: int, span: int | None, out: str = "preceding",
                          order: Sequence[str] = ORDER, unique: bool = True, before: DataFrame | None = None) -> DataFrame:
    """Add ``out``: array of the up to ``m`` values just before each row of its key.

    Rows with an equal last column of ``order`` are copies, and dropped unless
    ``unique`` says there are none.  ``before`` has the keys and ``values``,
    the last values ahead of ``df``.  ``span`` is None after ``split_busy``.
    """
    d, place = _sorted_chunks(df, keys, span, order, unique)
    w = Window.partitionBy(*place).orderBy(*order)
    local = F.collect_list(value).over(w.rowsBetween(-m, -1))
    if "_chunk" not in place and before is None:
        return d.select(*df.columns, local.alias(out))
    d = d.withColumn("_pos", F.row_number().over(w)).withColumn("_local", local)
    if "_chunk" not in place:
        carry = before.select(*keys, F.col("values").alias("_carry"))
    else:
        tails = d.groupBy(*place).agg(
            F.max_by(F.concat(F.col("_local"), F.array(F.col(value))), "_pos").alias("_tail")
        ).withColumn("_tail", last_n(F.col("_tail"), m))
        if before is not None:
            tails = tails.unionByName(before.select(*keys, F.lit(BEFORE_ALL).alias("_chunk"), F.col("values").alias("_tail")))
        wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-m, -1)
        carry = tails.select(*place, last_n(F.flatten(F.collect_list("_tail").over(wc)), m).alias("_carry"))
    joined = last_n(F.concat(F.coalesce(F.col("_carry"), F.array().cast(d.schema["_local"].dataType)), F.col("_local")), m)
    return (d.join(carry, place, "left")
            .withColumn(out, F.when(F.col("_pos") > m, F.col("_local")).otherwise(joined))
            .select(*df.columns, out))


def array_sums(arr: Column) -> tuple[Column, Column, Column]:
    """Count, exact sum and exact sum of squares of a numeric array."""
    zero = F.lit(0).cast(DEC)
    s1 = F.aggregate(arr, zero, lambda acc, x: acc + x.cast(DEC))
    s2 = F.aggregate(arr, zero, lambda acc, x: acc + x.cast(DEC) * x.cast(DEC))
    return F.size(arr).cast("bigint"), s1, s2


def with_running_sums(df: DataFrame, keys: Sequence[str], value: str, span: int | None, prefix: str = "run_",
                      order: Sequence[str] = ORDER, unique: bool = True, before: DataFrame | None = None) -> DataFrame:
    """Add ``run_n``, ``run_s1``, ``run_s2``: count, sum and sum of squares of
    ``value`` over the key's rows up to and including each row.

    ``unique``, ``span`` and ``order`` as above; ``before`` has the keys and ``n``, ``s1``
    and ``s2`` of the rows ahead of ``df``.
    """
    d, place = _sorted_chunks(df, keys, span, order, unique)
    w = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value).cast(DEC)
    names = [f"{prefix}{c}" for c in ("n", "s1", "s2")]
    local = [F.count(F.lit(1)).over(w), F.sum(v).over(w), F.sum(v * v).over(w)]
    if "_chunk" not in place and before is None:
        return d.select(*df.columns, *[c.cast(kind).alias(name) for c, kind, name in zip(local, ("bigint", DEC, DEC), names)])
    d = d.select("*", *[c.alias(name) for c, name in zip(local, ("_n", "_s1", "_s2"))])
    if "_chunk" not in place:
        carry = before.select(*keys, F.col("n").alias("_cn"), F.col("s1").alias("_cs1"), F.col("s2").alias("_cs2"))
    else:
        totals = d.groupBy(*place).agg(
            F.count(F.lit(1)).alias("_tn"), F.sum(v).cast(DEC).alias("_ts1"), F.sum(v * v).cast(DEC).alias("_ts2"))
        if before is not None:
            totals = totals.unionByName(before.select(
                *keys, F.lit(BEFORE_ALL).alias("_chunk"), F.col("n").alias("_tn"), F.col("s1").alias("_ts1"), F.col("s2").alias("_ts2")))
        wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(*place, *[F.sum(f"_t{c}").over(wc).alias(f"_c{c}") for c in ("n", "s1", "s2")])
    carried = lambda c, kind: (F.col(f"_{c}") + F.coalesce(F.col(f"_c{c}"), F.lit(0).cast(kind))).cast(kind)
    return d.join(carry, place, "left").select(
        *df.columns, *[carried(c, kind).alias(name) for c, kind, name in zip(("n", "s1", "s2"), ("bigint", DEC, DEC), names)])


def with_prior_max(df: DataFrame, order: str, value: str, out: str,
                   block: int = 1 << 20, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order``,
    of the same ``keys`` if there are any.

    ``order`` must be unique within the keys (for example an arrival position).
    Rows are cut into blocks of ``block`` consecutive positions; a running max
    runs per block and each block takes the max of all blocks before it from a
    per-block table, so no task holds the whole series.
    """
    place = [*keys, "_blk"]
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(*place).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(w))
    blocks = d.groupBy(*place).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*place, F.max("_bmax").over(wb).alias("_carry"))
    j = d.join(carry, place, "left")
    return j.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).select(*df.columns, out)


def with_prior_maxima(df: DataFrame, keys: Sequence[str], values: Sequence[str], span: int,
                      order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``prior_<value>`` for each of ``values``: its greatest over the key's
    earlier rows, null if they hold none.

    Unlike ``with_prior_max`` this takes any order that is unique within a key,
    and spreads a busy key over tasks by its number of rows.
    """
    rows, place = _sorted_chunks(df, keys, span, order, unique=True)
    earlier = Window.partitionBy(*place).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if "_chunk" not in place:
        return rows.select("*", *[F.max(v).over(earlier).alias(f"prior_{v}") for v in values])
    chunks_before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy(*place).agg(*[F.max(v).alias(f"_top_{v}") for v in values])
    carry = tops.select(*place, *[F.max(f"_top_{v}").over(chunks_before).alias(f"_carry_{v}") for v in values])
    rows = rows.select("*", *[F.max(v).over(earlier).alias(f"_local_{v}") for v in values]).join(carry, place)
    return rows.select(*df.columns, *[F.greatest(f"_local_{v}", f"_carry_{v}").alias(f"prior_{v}") for v in values])
