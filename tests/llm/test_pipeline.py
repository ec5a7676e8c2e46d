"""The whole pipeline over small tables built here."""
import random

import corpus_pipeline
from pyspark.sql import functions as F

ALPHABETS = {"en": "abcdefghij", "de": "klmnopqrst"}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(pick, lang, n):
    word = lambda: "".join(pick.choice(ALPHABETS[lang]) for _ in range(pick.randrange(3, 8)))
    return " ".join(word() for _ in range(n)) + "."


def tables(spark, folder, rows, items):
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_clean_documents(spark, tmp_path):
    pick = random.Random(1)
    rows = [(i, text(pick, lang, pick.randrange(30, 80)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 60)]
    items = [(1, text(pick, "en", 40))]
    rows += [(500, rows[0][1], "en", "s1"), (501, f"{text(pick, 'en', 30)}\n{items[0][1]}", "en", "s0"),
             (502, None, None, None), (503, "", "en", "s0"), (504, "12 34", None, "s2"), (505, text(pick, "de", 30_000), "de", "s1")]
    tables(spark, tmp_path, rows, items)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.scratch.written(stage(spark, docs, str(tmp_path)), f"test-{name}")
        assert left.columns == docs.columns
        gone[name] = {r.doc_id for r in docs.select("doc_id").subtract(left.select("doc_id")).collect()}
        docs = left
    assert gone == {"language": {502, 503, 504}, "near_duplicates": {500}, "decontamination": {501}}
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert result.count() and {r.doc_id for r in result.select("doc_id").collect()} <= kept
    assert result.agg(F.min("n_tokens")).first()[0] > 1


def test_empty_tables(spark, tmp_path):
    tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
