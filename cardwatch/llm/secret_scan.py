"""Finding secrets in documents, with a random forest against false alarms.

Any long run of key-like characters is a candidate, and so is any value that is
assigned to a name like "password"; most are checksums, ids, paths or words.  A forest trained on labelled findings tells them apart
by the candidate's length and character transitions, how much of it dictionary
words cover, whether it stands in a path, and the words beside it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from cardwatch.llm import scratch, text

MIN_CHARS = 16
DICTIONARY_WORDS = 5000
TRAINING_FINDINGS = 20_000
TRAINING_PARTITIONS = 8
TREES, DEPTH = 40, 8
THRESHOLD = 0.5

# Runs of characters that keys, tokens and hashes are made of, with a digit.
RUN = re.compile(r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=.-]*\d)[A-Za-z0-9_+/=.-]{%d,}" % MIN_CHARS, re.A)
# Whatever is assigned to a name like that of a key.
ASSIGNED = re.compile(
    r"""(?i:key|token|secret|passwor[dt]|passwd|passphrase|pass|pwd|pin|credentials?|auth)[\w-]*["'\]]*[ \t]*(?:=>|:=|=|:)[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|([^\s"']\S*))""")
NEIGHBOUR_BUCKETS = 48
_BESIDE = 60
_WORD = re.compile(r"\w+")


def candidate_spans(value: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order."""
    runs = {m.span() for m in RUN.finditer(value)}
    return sorted(runs | {m.span(m.lastindex) for m in ASSIGNED.finditer(value)})


def features(before: str, candidate: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The numbers the forest decides by."""
    codes = np.frombuffer(candidate.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.select([(codes >= 48) & (codes <= 57), (codes >= 97) & (codes <= 122), (codes >= 65) & (codes <= 90)], [0, 1, 2], 3)
    moves = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / max(1, len(codes) - 1)
    letters = "".join(re.findall("[A-Za-z]", candidate)).lower()
    covered = np.zeros(len(letters), bool)
    for size in range(4, 9):
        for start in range(len(letters) - size + 1):
            if letters[start:start + size] in dictionary:
                covered[start:start + size] = True
    path = [candidate.count("/"), candidate.count("."), before.endswith(("/", "\\", "://")), after.startswith(("/", "\\"))]
    beside = np.zeros(NEIGHBOUR_BUCKETS)
    for word in [*_WORD.findall(before)[-1:], *_WORD.findall(after)[:1]]:
        beside[zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % NEIGHBOUR_BUCKETS] = 1
    return [float(x) for x in (len(codes), len(set(candidate)) / len(codes), *np.bincount(kinds, minlength=4) / len(codes),
                               *moves, covered.mean() if len(letters) else 0.0, *path, *beside)]


def frequent_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The ``n`` words of 4 to 8 letters that occur most often."""
    plain = F.filter(text.words(F.lower("text")), lambda w: F.octet_length(w).between(4, 8) & ~w.rlike("[^a-z]"))
    rows = (docs.select(F.explode(plain).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "word").limit(n).collect())
    return frozenset(row["word"] for row in rows)


def candidates(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``doc_id``, ``start`` (code points before it), ``candidate`` and
    ``features`` of every candidate in ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("candidate", pa.string()), ("features", pa.list_(pa.float64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                value = value.as_py() or ""
                for start, end in candidate_spans(value):
                    found.append({"doc_id": doc_id, "start": start, "candidate": value[start:end], "features": features(
                        value[max(0, start - _BESIDE):start], value[start:end], value[end:end + _BESIDE], shared.value)})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, start long, candidate string, features array<double>")


def train(findings: DataFrame, dictionary: frozenset[str], limit: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """Fits the forest on ``findings`` (``doc_id``, ``text``, ``is_secret``):
    texts whose candidates are all secrets or all false alarms.  At most about
    ``limit`` of them are used, chosen by hash.  There is no forest without
    findings of both kinds."""
    share = min(1.0, limit / max(1, findings.count()))
    chosen = findings.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = candidates(chosen, dictionary).join(chosen.select("doc_id", "is_secret"), "doc_id")
    # The forest reads its rows many times and keeps statistics for each
    # partition, so the bounded sample is stored and read in a few.
    stored = scratch.written(labelled.select("features", "is_secret"), "findings").coalesce(TRAINING_PARTITIONS)
    rows = stored.select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label"))
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every candidate in ``docs`` with its ``score`` (0 to 1) and whether it
    is a secret: ``doc_id``, ``start``, ``candidate``, ``score``,
    ``is_secret``.

    ``findings`` are labelled texts as :func:`train` takes them; unless they
    are of both kinds, every candidate counts as a secret.  Null and empty texts have no candidates; repeated rows repeat
    their candidates; other columns are ignored.
    """
    dictionary = frequent_words(docs)
    model = train(findings, dictionary)
    found = candidates(docs, dictionary)
    if model is None:
        return found.select("doc_id", "start", "candidate", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    scored = model.transform(found.withColumn("features", array_to_vector("features")))
    score = F.element_at(vector_to_array("probability"), 2)
    return scored.select("doc_id", "start", "candidate", score.alias("score"), (score >= threshold).alias("is_secret"))
