"""Quality filter that cleans line by line before it judges the document.

Each line is held against three rules: it must end like a sentence, it must
not be navigation or clutter, and it must not be boilerplate.  Failing lines
are removed; a document that loses too much of its text this way is rejected.
All of it is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.llm import text

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LOST_SHARE = 0.5
SYMBOLS = "[#*$%&|<>]"

# Closing marks of a sentence, possibly followed by quotes or brackets.
SENTENCE_END = r"[.!?…:;。！？؟۔।॥][\"'”’»)\]]*$"
# Symbols and exclamation marks per word beyond which a line is a menu or clutter.
MAX_MARKS_PER_WORD = 0.3
# Phrases of notices and menus rather than of prose; only short lines count.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)"
    r"|licensed under|released under the|under the [\w ]*licen[sc]e|sign (in|up)|log in|subscribe|newsletter"
    r"|read more|share (this|on)|skip to content|back to top|javascript|click here)\b"
)
BOILERPLATE_MAX_WORDS = 25


def repeated_window_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur at least
    twice in the text, their first occurrence included.

    Windows are sorted by hash, so equal ones are neighbours; a text without
    repeated windows is not sorted at all.
    """
    def covered(ordered: Column) -> Column:
        following = F.concat(F.slice(ordered, 2, F.size(ordered) - 1), F.array(F.lit(None)))
        starts = F.flatten(F.zip_with(ordered, following, lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.array_sort(F.array_distinct(starts)), start, lambda acc, i: F.struct(
            i.alias("last"), (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n")), lambda acc: acc["n"])

    def counted(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, text.bind(ordered, covered)).otherwise(0)

    return F.coalesce(text.bind(text.window_hashes(words, window), counted), F.lit(0)).cast("long")


def line_fails(line: Column, n_words: Column, n_symbols: Column) -> Column:
    """Whether a line with at least one word breaks a rule."""
    shouts = F.char_length(line) - F.char_length(F.replace(line, F.lit("!"), F.lit("")))
    clutter = n_symbols + shouts > MAX_MARKS_PER_WORD * n_words + 1
    ending = F.right(text.trim_spaces(line), F.lit(6))
    return clutter | ~ending.rlike(SENTENCE_END) | ((n_words <= BOILERPLATE_MAX_WORDS) & line.rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Cleans ``docs`` (``doc_id``, ``text``) line by line and judges them.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the whole text, ``base_failed`` (under 20 words, or
    over 30 % of them in repeated windows), ``clean_text`` without the
    failing lines, ``lost_words`` and ``kept``.  A document is kept if its
    base holds and at most ``max_lost_share`` of its words were removed.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike; other columns pass through, and columns named like the added ones
    are replaced.
    """
    value = F.coalesce(F.col("text"), F.lit(""))

    def judged(lines: Column) -> Column:
        full = F.transform(F.filter(lines, lambda x: x["n"] > 0), lambda x: x["line"])
        good = F.filter(lines, lambda x: (x["n"] == 0) | ~line_fails(x["line"], x["n"], x["symbols"]))
        return F.struct(
            F.aggregate(lines, F.lit(0), lambda n, x: n + x["symbols"]).alias("n_symbols"),
            text.bind(full, lambda f: F.size(f) - F.size(F.array_distinct(f))).alias("n_dup_lines"),
            text.bind(good, lambda g: F.struct(
                F.array_join(F.transform(g, lambda x: x["line"]), "\n").alias("text"),
                F.aggregate(g, F.lit(0), lambda n, x: n + x["n"]).alias("n"))).alias("good"))

    lines = F.transform(F.split(value, "\n"), lambda line: F.struct(
        line.alias("line"), F.size(text.words(line)).alias("n"),
        F.regexp_count(line, F.lit(SYMBOLS)).alias("symbols")))
    facts = F.struct(text.bind(text.words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_window_words(words).alias("n_repeat_words"))).alias("words"), text.bind(lines, judged).alias("lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        docs.withColumn("_facts", F.explode(F.array(facts)))
        .withColumn("n_words", F.col("_facts.words.n_words"))
        .withColumn("word_chars", F.col("_facts.words.word_chars"))
        .withColumn("n_symbols", F.col("_facts.lines.n_symbols").cast("long"))
        .withColumn("n_dup_lines", F.col("_facts.lines.n_dup_lines").cast("long"))
        .withColumn("n_repeat_words", F.col("_facts.words.n_repeat_words"))
        .withColumn("base_failed", failed)
        .withColumn("clean_text", F.col("_facts.lines.good.text"))
        .withColumn("lost_words", F.col("n_words") - F.col("_facts.lines.good.n"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost_share * F.col("n_words")))
        .drop("_facts")
    )


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")
