"""The whole corpus pipeline on a small folder of tables."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = ("kept", "outliers", "_id", "_node", "_counts", "tokens", "n_tokens", "limit_symbols", "decoded_sha256", "document", "encoded", "found")


def _tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_columns_with_clashing_names_keep_their_values(spark, tmp_path):
    rng = random.Random(1)
    body = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60))
    texts = [body() for _ in range(40)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*texts, texts[3], texts[4], "short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    out = corpus_pipeline.run(spark, _tables(spark, tmp_path, docs))
    found = {r["doc_id"]: r for r in out.collect()}
    assert set(found) == set(range(40))
    assert all(r[c] == f"{c}{i}" for i, r in found.items() for c in CLASHING)
    assert all(len(r["tokens_"]) == 4 * r["n_tokens_"] > 0 for r in found.values())


def test_empty_documents_pass_all_stages(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    out = corpus_pipeline.run(spark, _tables(spark, tmp_path, docs))
    assert out.count() == 0 and out.columns == ["doc_id", "lang", "source", "tokens", "n_tokens", "decoded_sha256"]
