"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of hashed character n-grams.  Each
language has several centroids, found by clustering a sample of its labelled
texts, so that it may hold different kinds of text.  The language of the
centroid with the highest cosine wins; a text too far from all of them is
rejected.

Document frequencies cover every labelled text.  The clustering takes at most
``SAMPLE`` texts per language, chosen by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

FEATURES = 4096
CENTROIDS = 4
SAMPLE = 1000
# The cosine that a text holding every feature must reach.  A text with fewer
# features is farther from any centroid; what it must reach falls with the
# square root of their share.
MIN_COSINE = 0.5
UNKNOWN = "und"

_ODD = np.uint32(2654435761)
# Lower-cases A-Z and turns every other ASCII character but a-z into a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 2-, 3- and 4-byte n-grams of a text's letters;
    those that are only space do not count."""
    chars = _FOLD[np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)]
    chars = chars[np.concatenate(([True], (chars[1:] != 32) | (chars[:-1] != 32)))].astype(np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    gram = chars
    for size in (2, 3, 4):
        gram = (gram[:-1] << np.uint32(8)) | chars[size - 1:]
        if len(gram):
            counts += np.bincount(((gram + np.uint32(size)) * _ODD) >> np.uint32(20), minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def vector(text: str, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(ngram_counts(text)) * idf
    return (weights / max(np.linalg.norm(weights), 1e-12)).astype(np.float32)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """At most ``k`` unit centroids by spherical k-means, started from the
    mean and then from the vector farthest from all starts so far."""
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)

    centres = unit(vectors.mean(axis=0))[None, :]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([unit(vectors[nearest == c].mean(axis=0)) for c in np.unique(nearest)])
    return centres


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, text: str | None, min_cosine: float = MIN_COSINE) -> tuple[str, float, bool]:
        """The closest language, the cosine of its nearest centroid, and
        whether that is too far away."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        weights = vector(text, self.idf)
        cosines = self.centroids @ weights
        best = int(cosines.argmax())
        floor = min_cosine * np.sqrt(np.count_nonzero(weights) / FEATURES)
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < floor)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold each feature, followed by the number of texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total[:-1] += ngram_counts(text.as_py()) > 0
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])

    rows = texts.select("text").mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(FEATURES + 1, np.int64)
    for row in rows.collect():  # one row per feature, whatever the input
        frequencies[row["feature"]] = row["n"]
    return frequencies


def fit(labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """Learns from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``)
    that have both a text and a language."""
    labelled = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    frequencies = _document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 0.1
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # A hash threshold leaves about the sample of each language; the rest of
    # the bound is applied inside the group.
    share = F.least(F.lit(1.0), F.lit(0.9 * sample) / F.col("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(place < share).select("doc_id", "lang", "text")

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows.sort_values("doc_id")["text"].head(sample)
        found = cluster(np.vstack([vector(text, idf) for text in texts]), centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tolist() for c in found]})

    rows = chosen.groupBy("lang").applyInPandas(centres, "lang string, centre array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centre"]))
    return LanguageModel(idf, np.array([r["centre"] for r in rows], np.float32).reshape(-1, FEATURES), [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` to
    ``docs``, from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0 and
    rejected.  Repeated rows get the same answer; other columns pass through,
    and columns named like the added ones are replaced.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.nearest(text.as_py(), min_cosine) for text in batch.column("text")]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    return docs.mapInArrow(predict, schema)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents
    that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
