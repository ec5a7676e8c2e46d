"""Benchmark decontamination by canonical templates.

Numbers, units and names are replaced by typed placeholders, so a question
asked again with other values has the same template.  Windows of template
words are joined by hash with those of the benchmark.  Where they meet, the
slots are compared: a re-parameterised question replaces each value by the
same other value throughout, unrelated text does not.  Windows with a value out
of line do not count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardwatch.llm import scratch, text

WINDOW = 5
MIN_COVERAGE = 0.8
# An unbroken run also counts if it has half the words of the item, but at least
# the first number of words, or if it reaches the second.
MIN_RUN, LONG_RUN = 12, 25
# Windows with fewer plain words say too little.
MIN_PLAIN_WORDS = 3
# Benchmark windows up to this number (some 100 MB) are sent to every task.
BROADCAST_WINDOWS = 2_000_000

NUMBER, UNIT, NAME = "<num>", "<unit>", "<name>"
# Units of measure and currency that may follow a number.
UNITS = ("mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|cl|l|s|sec|min|h|hr|hrs|hours?|minutes?|seconds?|days?|weeks?"
         "|months?|years?|metres?|meters?|kilometres?|kilometers?|miles?|grams?|kilograms?|litres?|liters?|feet|inches"
         "|dollars?|euros?|pounds?|cents?|usd|eur|gbp|percent|degrees?|mph|kmh")


# Punctuation that does not belong to a word.
PUNCTUATION = ".,;:!?\"'()[]{}…“”„‘’«»*_|#$%&-–—/"
_GAP = r"\x20\x09-\x0D"


def _bare(column: Column) -> Column:
    """Without punctuation, and with all white space as plain spaces."""
    return F.translate(column, text.SPACES[1:] + PUNCTUATION, " " * len(text.SPACES[1:]))


def _filled(column: Column) -> Column:
    """The text with placeholders for numbers and units.

    A number is a word of digits and signs, a unit follows a number.  Most
    texts hold no digit and skip both.
    """
    value = F.coalesce(column, F.lit(""))
    numbers = F.regexp_replace(value, rf"(?<![^{_GAP}])[^\p{{L}}{_GAP}]*[0-9][^\p{{L}}{_GAP}]*(?![^{_GAP}])", NUMBER)
    units = F.regexp_replace(numbers, rf"(?i)(?<=<num>[{_GAP}])({UNITS})(?=[.,;:!?)]*(?:[{_GAP}]|$))", UNIT)
    return F.when(value.rlike("[0-9]"), units).otherwise(value)


def templates(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the words of each text in lower case without punctuation,
    with one placeholder for each number, unit and name: ``plain`` and
    ``named``.

    A name is a capitalised word within a sentence.  In ``named`` the same
    word is a name at the start of a sentence too; it is null if that changes
    nothing.  A passage may stand in a text that uses its first words as names
    elsewhere, so both forms are compared.
    """
    inner = rf"\p{{Lu}}(?<=[\p{{L}},;>][{_GAP}]\p{{Lu}})[\p{{Ll}}"
    filled = rows.select(*keys, _filled(F.col("text")).alias("filled"))
    found = filled.select(*keys, F.regexp_replace("filled", inner + "'’-]+", NAME).alias("value"),
                          F.regexp_extract_all("filled", F.lit(inner + "-]+"), F.lit(0)).alias("names"))
    first = F.regexp_extract_all("value", F.lit(r"(?<!\p{L})\p{Lu}[\p{Ll}-]+"), F.lit(0))
    again = found.select(*keys, "value", F.when(F.size("names") > 0, F.array_intersect(first, "names")).alias("again"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("again", "|"), F.lit(r")(?:['’]\p{Ll}*)?(?![\p{L}'’-])"))
    words = lambda value: text.words(F.lower(_bare(value)))
    return again.select(*keys, words(F.col("value")).alias("plain"), F.when(
        F.size("again") > 0, words(F.regexp_replace("value", pattern, F.lit(NAME)))).alias("named"))


def _windows(rows: DataFrame, key: str, window: int) -> DataFrame:
    """``key``, ``at`` and the hash of each template window, of both forms
    where they differ."""
    hashes = templates(rows, key).select(
        key, text.window_hashes(F.col("plain"), window).alias("plain"),
        F.when(F.col("named").isNotNull(), text.window_hashes(F.col("named"), window)).alias("named"))
    other = F.transform("named", lambda h, i: F.when(h != F.get("plain", i), h))
    return (hashes.select(key, F.size("plain").alias("n"), F.posexplode(F.concat("plain", F.coalesce(
        other, F.array().cast("array<bigint>")))).alias("at", "window"))
        .filter("window is not null").select(key, (F.col("at") % F.col("n")).alias("at"), "window"))


def _covered(places: Column, window: int) -> Column:
    """The number of words in the windows at ``places``."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + (window - 1))))))


def _longest_run(places: Column, window: int) -> Column:
    """The words of the longest part that windows at ``places`` cover without
    a gap."""
    def longer(run: Column, at: Column) -> Column:
        start = F.when(at - run["last"] <= window, run["start"]).otherwise(at)
        return F.struct(start.alias("start"), at.alias("last"), F.greatest(run["best"], at + window - start).alias("best"))

    none = F.struct(F.lit(-2 * window).alias("start"), F.lit(-2 * window).alias("last"), F.lit(0).alias("best"))
    return F.aggregate(F.array_sort(places), none, longer, lambda run: run["best"])


def _consistent_places(windows: Column, pairs: Column) -> Column:
    """The places of the windows whose slots fit the rest of their copy.

    Each value of the item stands for the value that most windows put in its
    place; a window with another one is left out, not the whole copy.
    """
    votes = F.transform(pairs, lambda p: F.struct(
        F.size(F.filter(windows, lambda w: F.array_contains(w["pairs"], p))).alias("n"), p["doc"].alias("doc"), p.alias("pair")))
    odd = text.bind(votes, lambda votes: F.transform(F.filter(votes, lambda v: F.exists(votes, lambda o: (
        o["pair"]["item"] == v["pair"]["item"]) & (F.struct(o["n"], o["doc"]) > F.struct(v["n"], v["doc"])))), lambda v: v["pair"]))
    all_fit = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["item"])))
    fitting = text.bind(odd, lambda odd: F.filter(windows, lambda w: ~F.exists(w["pairs"], lambda p: F.array_contains(odd, p))))
    return F.transform(F.when(all_fit, windows).otherwise(fitting), lambda w: w["item_at"])


def _enough_run(n_words: Column) -> Column:
    return F.greatest(F.lit(MIN_RUN), F.least(F.lit(LONG_RUN), n_words / 2))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Windows of the benchmark that hold enough plain words, in both forms,
    with the number of words that such windows cover in their item."""
    plain = F.size(F.filter("run", lambda w: ~w.isin(NUMBER, UNIT, NAME)))
    forms = templates(benchmark.filter("item_id is not null"), "item_id").select(
        "item_id", F.explode(F.array_distinct(F.array("plain", F.coalesce("named", "plain")))).alias("words"))
    runs = (
        forms.filter(F.size("words") >= window)
        .select("item_id", "words", F.posexplode(F.expr(f"sequence(1, size(words) - {window} + 1)")).alias("item_at", "start"))
        .select("item_id", "item_at", F.slice("words", F.col("start"), window).alias("run"))
        .filter(plain >= min(MIN_PLAIN_WORDS, window))
        .select("item_id", "item_at", text.bind(F.col("run"), lambda run: F.xxhash64(
            *[F.xxhash64(F.get(run, F.lit(k))) for k in range(window)])).alias("window")).distinct()
    )
    sizes = runs.groupBy("item_id").agg(_covered(F.collect_set("item_at"), window).alias("n_words"))
    return runs.join(sizes, "item_id")


def leaked_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The benchmark items found in each document: ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words in template windows found with
    consistent slots) and ``same_values`` (true if no value was replaced).
    An item counts from ``min_coverage``, or with a long unbroken run of words.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Null and empty texts match nothing, nor do items shorter than a
    window: they cannot be told from common phrases.  Rows that repeat an id
    count as one; rows without an id are ignored.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    items = scratch.written(benchmark_windows(benchmark, window), "benchmark-windows")
    small = items.count() <= BROADCAST_WINDOWS
    hits = (_windows(docs, "doc_id", window).join(F.broadcast(items) if small else items, "window")
            .select("doc_id", "at", "item_id", "item_at", "n_words").distinct())
    # Most hits are single windows; only pairs that can reach the coverage go on.
    hits = scratch.written(hits, "benchmark-hits")
    likely = scratch.written(
        hits.groupBy("doc_id", "item_id", "n_words").agg(_covered(F.collect_set("item_at"), window).alias("n"))
        .filter(F.col("n") >= F.least(min_coverage * F.col("n_words"), _enough_run(F.col("n_words")))).select("doc_id", "item_id"), "benchmark-likely")
    hits = hits.join(likely, ["doc_id", "item_id"])
    slots = _slots(docs.join(likely.select("doc_id").distinct(), "doc_id"), "doc_id", hits.select("doc_id", "at"), window)
    asked = _slots(benchmark.select("item_id", "text"), "item_id",
                   hits.select("item_id", F.col("item_at").alias("at")), window).withColumnsRenamed(
        {"at": "item_at", "values": "item_values"})
    # Windows at one distance between document and item belong to one copy.
    copies = (
        hits.join(slots, ["doc_id", "at"]).join(asked, ["item_id", "item_at"])
        .select("doc_id", "item_id", "n_words", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
                F.filter(F.zip_with("item_values", "values", lambda item, doc: F.struct(
                    item["word"].alias("item"), doc["word"].alias("doc"), item["slot"].alias("slot"))), lambda p: p["slot"]).alias("pairs"))
        .groupBy("doc_id", "item_id", "n_words", "shift")
        .agg(F.collect_set(F.struct("item_at", "pairs")).alias("windows"))
        .withColumn("pairs", F.array_distinct(F.flatten("windows.pairs")))
        .withColumn("found", _consistent_places(F.col("windows"), F.col("pairs")))
    )
    return (
        copies.filter(F.size("found") > 0)
        .withColumn("same", F.forall("pairs", lambda p: p["item"] == p["doc"]))
        .groupBy("doc_id", "item_id", "n_words")
        .agg(_covered(F.array_distinct(F.flatten(F.collect_set("found"))), window).alias("n"),
             F.max(_longest_run(F.col("found"), window)).alias("run"), F.every("same").alias("same_values"))
        .withColumn("coverage", F.least(F.lit(1.0), F.col("n") / F.col("n_words")))
        .filter((F.col("coverage") >= min_coverage) | (F.col("run") >= _enough_run(F.col("n_words"))))
        .select("doc_id", "item_id", "coverage", "same_values")
    )


def _slots(rows: DataFrame, key: str, places: DataFrame, window: int) -> DataFrame:
    """The original words of the named windows, and which of them are behind
    placeholders."""
    # Words of punctuation alone have no place in the template.
    originals = F.filter(text.words(F.col("text")), lambda w: _bare(w) != "")
    template = F.coalesce("named", "plain")
    words = templates(rows.dropDuplicates([key]), key, "text").select(
        key, F.arrays_zip(originals.alias("word"), template.alias("template")).alias("words"))
    return places.distinct().join(words, key).select(key, "at", F.transform(
        F.slice("words", F.col("at") + 1, window),
        lambda w: F.struct(F.lower(_bare(w["word"])).alias("word"), w["template"].isin(NUMBER, UNIT, NAME).alias("slot"))).alias("values"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = leaked_items(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def decontamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in ``documents``."""
    return leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
