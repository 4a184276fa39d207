"""The forest against the pattern alone, on made-up credentials and look-alikes it was not fitted on."""

from __future__ import annotations

import pytest
from corpus import documents
from pyspark.sql import functions as F

from payrecon.llm import example_findings, secret_scan
from payrecon.llm.tables import stored


def test_forest_removes_what_the_pattern_wrongly_proposes(spark, monkeypatch):
    monkeypatch.setattr(example_findings, "EXAMPLES", 3000)
    docs, words = documents(spark), ["river", "paper", "letter", "market", "summer"]
    model = secret_scan.fit_forest(secret_scan.example_findings(docs.where("text is not null and length(text) < 900"), words))
    # Other texts give other values; the words are other ones as well.
    others = secret_scan.example_findings(docs.where("length(text) >= 900"), ["forest", "winter", "castle", "yellow", "bridge"])
    judged = stored(others.select("label", (secret_scan.forest_score(model, F.struct(*secret_scan.FEATURES)) >= 0.5).alias("secret")), "judged")
    counts = {(r["label"], r["secret"]): r["count"] for r in judged.groupBy("label", "secret").count().collect()}
    proposed = counts.get((0.0, True), 0) + counts[0.0, False]
    assert proposed > 500 and counts.get((0.0, True), 0) < 0.05 * proposed
    assert counts[1.0, True] > 0.95 * (counts[1.0, True] + counts.get((1.0, False), 0))


def test_findings_of_one_kind_teach_nothing(spark):
    row = ", ".join(f"1.0 AS {name}" for name in (*secret_scan.FEATURES, "label"))
    with pytest.raises(ValueError, match="findings that are not"):
        secret_scan.fit_forest(spark.sql(f"SELECT {row}"))


def test_common_words_cover_all_texts(spark):
    docs = spark.createDataFrame([("Tree tree, tree house",), (None,), ("house beef été a",), ("a" * 40,)], "text string")
    assert secret_scan.common_words(docs) == ["tree", "house"]
