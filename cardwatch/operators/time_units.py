"""Epoch-aligned time units as integer microseconds."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def unit_start(ts, width_us: int) -> Column:
    """Start, in epoch microseconds, of the width-aligned unit holding ``ts``."""
    m = micros(ts)
    return m - F.pmod(m, F.lit(width_us))


def to_ts(us) -> Column:
    return F.timestamp_micros(F.col(us) if isinstance(us, str) else us)


def pane_width(size_us: int, slide_us: int) -> int:
    """Length of the panes every window of a sliding window is made of."""
    return gcd(size_us, slide_us)


def unit_chain(pane_us: int, base_us: int = MICROS, max_ratio: int = 60) -> list[int]:
    """Widths from a fine tick up to the pane, each dividing the next.

    Rows are first summarised per tick (the only step that sorts raw rows),
    then ticks are merged into coarser units, at most ``max_ratio`` at a time,
    so that every merge step holds a bounded list.
    """
    if pane_us <= base_us or pane_us % base_us:
        start = gcd(pane_us, base_us)
        if start == pane_us:
            return [pane_us]
        base_us = start
    chain = [base_us]
    while chain[-1] < pane_us:
        rest = pane_us // chain[-1]
        step = max(d for d in range(1, min(rest, max_ratio) + 1) if rest % d == 0)
        if step == 1:
            step = rest
        chain.append(chain[-1] * step)
    return chain
