"""Summaries of ordered runs of amounts, merged up to sliding windows.

The shipped detector needs, per window, the count, the sum, the last
transaction and ``ssd``: the sum of squared differences of successive amounts
in ``(ts, seq)`` order, the first amount differenced against 0.  ``ssd``
depends on order, so no built-in aggregate gives it.

A run summary of consecutive rows is ``(n, total, first, last, inner)``,
``inner`` being the squared successive differences inside the run.  Two runs
A then B merge into

    n = A.n + B.n, total = A.total + B.total, first = A.first, last = B.last,
    inner = A.inner + B.inner + (B.first - A.last)^2

and a window's ``ssd`` is ``first^2 + inner``.  The merge is associative, not
commutative, so runs are merged in time order.

Plan:

1. rows -> ticks (a pane, or a fraction of a long one): the only step that
   sorts raw rows, with a ``lag`` over ``(keys, tick)`` partitions.  Copies of a
   transaction share their partition and sit next to each other after the sort,
   so they are dropped in the same pass, with no separate shuffle.
2. ticks -> panes (``gcd(size, slide)``), where these are longer.
3. panes -> windows: panes are dealt out by key and span of time, in which a
   sorted window function gives each pane those that share a window with it.
   Windows with the same panes are merged once, and come into being in the
   task that has their panes: the many overlapping windows are never shuffled,
   and a filter on their figures applies before they are told apart.

Raw rows are shuffled once, and panes once more.  Where a key's windows are short,
its raw rows are dealt out by span of time at once, and all steps run where they
are.  The rows of one key in one tick, or in such a span, are the largest unit of
work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.time_units import (
    MICROS, pane_width, to_ts, unit_chain, unit_start,
)
from cardwatch.functions.scoring import amount, float_diff_squared

LAST_FIELDS = ["seq", "ts", "card_id", "transaction_value", "amount"]


# The longest time whose rows are sorted as one unit, of all keys and of one.
TICK = 60 * MICROS
KEYED_TICK = 3600 * MICROS
# A span of time, in which one task finds a key's windows, has up to so many panes.
SPAN_PANES = 2048
# Raw rows are dealt out by span if a span is at least so many times as long as a window.
SPAN_SIZES = 4


def in_spans(rows: DataFrame, unit: Column, size_us: int, pane_us: int, span_us: int) -> DataFrame:
    """Repeats rows for every ``_span`` of time with windows that hold them.

    A span has the windows that start in it, so it needs panes from the next.
    ``unit`` is the start of a row's pane.
    """
    begin = lambda at: at - F.pmod(at, F.lit(span_us))
    first, last = begin(unit - (size_us - pane_us)), begin(unit)
    return rows.withColumn("_span", F.explode(F.when(first == last, F.array(last)).otherwise(F.array(first, last))))


def tick_summaries(txns: DataFrame, keys: list[str], tick_us: int, unique: bool = False) -> DataFrame:
    """One summary per (keys, tick) of the transactions in it.

    ``txns`` needs card_id, transaction_value, ts, seq.  Copies (equal
    ``seq``) are dropped unless ``unique`` says there are none.
    """
    rows = txns.select(
        *[F.col(k) for k in keys if k not in ("card_id",)],
        "card_id", "transaction_value", "ts", "seq",
        amount("transaction_value").alias("amount"),
        unit_start("ts", tick_us).alias("_unit"),
    )
    w = Window.partitionBy(*keys, "_unit").orderBy("ts", "seq")
    if not unique:
        rows = rows.withColumn("_prev_seq", F.lag("seq").over(w)).filter(
            F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))
        )
    rows = rows.withColumn("_prev_amount", F.lag("amount").over(w)).withColumn(
        "_d2",
        F.when(F.col("_prev_amount").isNull(), F.lit(0.0)).otherwise(
            float_diff_squared("amount", "_prev_amount")
        ),
    )
    order = F.struct("ts", "seq")
    return rows.groupBy(*keys, "_unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("amount").cast("double")).alias("total"),
        F.sum("_d2").alias("inner"),
        F.min_by("amount", order).alias("first"),
        F.max_by("amount", order).alias("last"),
        F.max_by(F.struct(*LAST_FIELDS), order).alias("last_row"),
    )


def _merged(runs: DataFrame, group: list[str], extra_last: bool = True) -> DataFrame:
    """One summary for the runs of each group, in order of ``_unit``."""
    gap = F.pow((F.col("first") - F.lag("last").over(Window.partitionBy(*group).orderBy("_unit"))).cast("double"), 2)
    aggs = [
        F.count(F.lit(1)).alias("panes"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum(F.col("inner") + F.col("_gap")).alias("inner"),
        F.min_by("first", "_unit").alias("first"),
        F.max_by("last", "_unit").alias("last"),
    ]
    if extra_last:
        aggs.append(F.max_by("last_row", "_unit").alias("last_row"))
    return runs.withColumn("_gap", F.coalesce(gap, F.lit(0.0))).groupBy(*group).agg(*aggs)


def merge_units(runs: DataFrame, keys: list[str], width_us: int) -> DataFrame:
    """Merge run summaries (column ``_unit`` = start in microseconds) into
    coarser, width-aligned units."""
    runs = runs.withColumn("_outer", F.col("_unit") - F.pmod(F.col("_unit"), F.lit(width_us)))
    return _merged(runs, [*keys, "_outer"]).drop("panes").withColumnRenamed("_outer", "_unit")


def pane_summaries(txns: DataFrame, keys: list[str], pane_us: int, unique: bool = False) -> DataFrame:
    """Run summaries per (keys, pane), pane start in ``_unit`` (microseconds)."""
    chain = unit_chain(pane_us, KEYED_TICK if keys else TICK)
    runs = tick_summaries(txns, keys, chain[0], unique=unique)
    for width in chain[1:]:
        runs = merge_units(runs, keys, width)
    return runs


def window_starts(unit_start: Column, unit_us: int, size_us: int, slide_us: int) -> Column:
    """Starts (microseconds) of the sliding windows that contain a unit.

    Windows are epoch-aligned ``[start, start + size)`` starting at multiples
    of ``slide``, which need not divide ``size``; a single row is a unit of 1.
    """
    per = -(-size_us // slide_us)
    u = unit_start
    latest = u - F.pmod(u, F.lit(slide_us))
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda j: latest - j * F.lit(slide_us))
    return F.filter(starts, lambda s: (s <= u) & (u + F.lit(unit_us) <= s + F.lit(size_us)))


def windows_of(panes: DataFrame, keys: list[str], size_us: int, slide_us: int, pane_us: int, empty: Column,
               add: Callable[[Column, Column], Column], span_us: int | None = None) -> DataFrame:
    """Every sliding window that contains a pane, with its panes merged.

    ``panes`` has one row per keys and ``_unit``, the pane's start.  ``add``
    merges a pane into what ``empty`` begins, in order of time.  Output: the
    columns of the window's last pane, ``_ws``, the window's start, and
    ``merged``.  ``span_us`` is given if the panes went through ``in_spans``.

    Between two panes lie windows that all end with the first of them.  Those
    that also begin with the same pane are merged as one.
    """
    reach = size_us - pane_us
    span = span_us or size_us * max(1, SPAN_PANES * pane_us // size_us)
    unit = F.col("_unit")
    rows = panes if span_us else in_spans(panes, unit, size_us, pane_us, span)
    panes = panes.drop("_span")
    order = Window.partitionBy(*keys, "_span").orderBy("_unit")
    rows = rows.select(
        "*", F.collect_list(F.struct(*[c for c in panes.columns if c not in (*keys, "last_row")])).over(
            order.rangeBetween(-reach, 0)).alias("_panes"),
        F.lead("_unit").over(order).alias("_next"))

    newest = F.least(unit, F.col("_next") - size_us, F.col("_span") + (span - 1))
    oldest = F.greatest(unit - reach, "_span")

    def starts(i: Column) -> Column:
        """The windows that begin with the pane at a place in the list."""
        latest = F.least(newest, F.get("_panes", i)["_unit"])
        return F.struct(i.alias("i"), (latest - F.pmod(latest, F.lit(slide_us))).alias("newest"),
                        F.greatest(oldest, F.get("_panes", i - 1)["_unit"] + 1).alias("oldest"))

    every = F.transform(F.sequence(F.lit(0), F.size("_panes") - 1), starts)
    some = F.filter(every, lambda s: s["newest"] >= s["oldest"])
    merged = F.transform(some, lambda s: F.struct(s["newest"].alias("newest"), s["oldest"].alias("oldest"), F.aggregate(
        F.slice("_panes", s["i"] + 1, F.size("_panes")), empty, add).alias("merged")))
    rows = rows.select(*panes.columns, F.explode(merged).alias("_w"))
    return rows.select(*panes.columns, F.col("_w.merged").alias("merged"), F.explode(
        F.sequence("_w.newest", "_w.oldest", F.lit(-slide_us).cast("bigint"))).alias("_ws"))


def windows_from_panes(panes: DataFrame, keys: list[str], size_us: int, slide_us: int,
                       pane_us: int, extra_last: bool = True, span_us: int | None = None) -> DataFrame:
    """Merge pane summaries into every sliding window that contains them.

    Output: keys, window_start, window_end, panes, n, total, ssd, last and
    (optionally) last_row; only windows holding a pane exist.
    """
    def add(a: Column, p: Column) -> Column:
        gap = F.pow((p["first"] - a["last"]).cast("double"), 2)
        return F.struct((a["panes"] + 1).alias("panes"), (a["n"] + p["n"]).alias("n"), (a["total"] + p["total"]).alias("total"),
                        (a["ssd"] + gap + p["inner"]).alias("ssd"), p["last"].alias("last"))

    zero = lambda name, kind: F.lit(0).cast(kind).alias(name)
    # The first amount of a window is differenced against 0.
    empty = F.struct(zero("panes", "bigint"), zero("n", "bigint"), zero("total", "double"), zero("ssd", "double"),
                     zero("last", panes.schema["last"].dataType))
    w = windows_of(panes, keys, size_us, slide_us, pane_us, empty, add, span_us)
    return w.select(*keys, to_ts("_ws").alias("window_start"), to_ts(F.col("_ws") + F.lit(size_us)).alias("window_end"),
                    "merged.*", *(["last_row"] if extra_last else []))


def _versions(runs: DataFrame, unit: str, until: str | None = None) -> DataFrame:
    """Repeats each run for every ``_since`` of its unit that it counts from.

    ``until`` names the next ``_since`` of the same run, which replaces it.
    """
    counts = lambda s: (s >= F.col("_since")) & (F.lit(True) if until is None else F.col(until).isNull() | (s < F.col(until)))
    every = runs.withColumn("_every", F.collect_set("_since").over(Window.partitionBy(unit)))
    return every.withColumn("_since", F.explode(F.filter("_every", counts))).drop("_every")


def counted_window_summaries(rows: DataFrame, size_us: int, slide_us: int, after: Column,
                             lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Window summaries of all keys when a row counts only in its windows that
    end later than ``after``; of the windows ending in ``(lo, hi]``.

    ``rows`` holds each transaction once.  Most rows count in all their windows.
    A tick has one summary for the windows without its late rows, and one more
    from each window on in which some of them begin to count, so rows are
    repeated only in ticks with late ones.  The same holds for panes, which are
    then merged per window.
    """
    t = F.unix_micros("ts")
    open_until = F.greatest(t, after) - F.lit(size_us)
    latest = lambda at: at - F.pmod(at, F.lit(slide_us))
    rows = rows.withColumn("_since", latest(open_until) + F.lit(slide_us)).filter(F.col("_since") <= latest(t))
    in_range = lambda first, last: (F.lit(True) if lo is None else last + F.lit(size_us) > F.lit(lo)) & (
        F.lit(True) if hi is None else first + F.lit(size_us) <= F.lit(hi))
    chain = unit_chain(pane_width(size_us, slide_us))
    rows = rows.filter(in_range(F.col("_since"), latest(t))).withColumn("_tick", unit_start("ts", chain[0]))
    runs = tick_summaries(_versions(rows, "_tick"), ["_tick", "_since"], chain[0], unique=True).drop("_tick")
    for width in chain[1:]:
        runs = runs.withColumn("_outer", F.col("_unit") - F.pmod(F.col("_unit"), F.lit(width)))
        runs = runs.withColumn("_next", F.lead("_since").over(Window.partitionBy("_outer", "_unit").orderBy("_since")))
        runs = _merged(_versions(runs, "_outer", "_next"), ["_outer", "_since"]).drop("panes").withColumnRenamed("_outer", "_unit")
    newer = F.lead("_since").over(Window.partitionBy("_unit").orderBy("_since")) - F.lit(slide_us)
    runs = runs.withColumn("_last", F.least(latest(F.col("_unit")), newer)).withColumn(
        "_ws", F.explode(F.sequence("_since", "_last", F.lit(slide_us).cast("bigint"))))
    ssd = F.pow(F.col("first").cast("double"), 2) + F.col("inner")
    return _merged(runs.filter(in_range(F.col("_ws"), F.col("_ws"))), ["_ws"]).select(
        to_ts("_ws").alias("window_start"), to_ts(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        "panes", "n", "total", ssd.alias("ssd"), "last", "last_row")


def sliding_summaries(txns: DataFrame, keys: list[str], size_s: int, slide_s: int,
                      unique: bool = False) -> DataFrame:
    """Per (keys, window): n, total, mean, ssd, sigma and the last transaction.

    Windows of ``size_s`` seconds sliding by ``slide_s``, epoch-aligned; each
    window's first amount is differenced against 0.
    """
    size_us, slide_us = size_s * MICROS, slide_s * MICROS
    pane_us = pane_width(size_us, slide_us)
    # Short windows: few rows lie in two spans, and panes hold hardly fewer rows than the table.
    span_us = KEYED_TICK if keys and size_us * SPAN_SIZES <= KEYED_TICK else None
    place = keys
    if span_us:
        columns = list(dict.fromkeys([*keys, "card_id", "transaction_value", "ts", "seq"]))
        place = [*keys, "_span"]
        txns = in_spans(txns.select(*columns), unit_start("ts", pane_us), size_us, pane_us, span_us).repartition(*place)
    panes = pane_summaries(txns, place, pane_us, unique=unique)
    win = windows_from_panes(panes, keys, size_us, slide_us, pane_us, span_us=span_us)
    return win.select(
        *keys, "window_start", "window_end", "n", "total",
        (F.col("total") / F.col("n")).alias("mean"),
        "ssd",
        F.sqrt(F.col("ssd") / F.col("n")).alias("sigma"),
        "last_row",
    )
