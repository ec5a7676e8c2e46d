"""Column expressions on text that several operators share.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often
    ``use`` refers to it; the optimiser would otherwise repeat it inside
    lambdas, once per element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for null.

    Plain replacements and a split at one character are several times faster
    than a split at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def window_hashes(words: Column, window: int) -> Column:
    """A hash of each run of ``window`` words; null if there are fewer."""
    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= window, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])))

    return bind(F.transform(words, lambda word: F.xxhash64(word)), runs)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def trim_spaces(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def wide_hash(*values: Column) -> Column:
    """A 128-bit hash as a struct of two longs, for exact matching by hash
    over any number of rows."""
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("wide"), *values).alias("b"))
