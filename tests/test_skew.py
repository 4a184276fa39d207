"""Hot and missing join keys: split joins give the same rows as plain ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payrecon import jobs
from payrecon.operators.joins import SkewPolicy, find_hot_keys, join_tables
from payrecon.plans import reconciliation, reports
from payrecon.plans.inputs import Inputs

LOW = SkewPolicy(split_rows=7)


def multiset(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) and v == v else str(v) for v in r) for r in df.collect())


def detail(spark, folder, skew):
    inputs = Inputs.from_folder(spark, folder, skew=skew)
    priced = inputs.priced()
    rows = reconciliation.job_rows(priced, inputs.clean_financials, inputs.clean_jobs)
    return reconciliation.booking_detail(priced, inputs.workers, rows, hot_workers=inputs.hot_workers,
                                         hot_jobs=inputs.hot_jobs)


def test_hot_key_joins_match_plain_joins(spark, small_tables):
    policy = SkewPolicy(split_rows=50)
    inputs = Inputs.from_folder(spark, small_tables, skew=policy)
    assert inputs.hot_jobs, "the warehouse job should count as hot under this budget"
    assert multiset(detail(spark, small_tables, policy)) == multiset(detail(spark, small_tables, None))


def test_every_key_above_the_budget_is_hot(spark):
    df = spark.createDataFrame([("a",)] * 30 + [("b",)] * 8 + [("c",)] * 7 + [(None,)] * 40, "key string")
    assert {tuple(r) for r in find_hot_keys(df, "key", LOW).table.collect()} == {("a", 5), ("b", 2)}
    assert not find_hot_keys(df, "key", SkewPolicy(split_rows=30))
    assert not find_hot_keys(df, "key", None)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_joins_of_each_kind(spark, how):
    keys = ["hot"] * 30 + ["gone"] * 20 + ["k1", "k2", ""] + [None] * 25
    left = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("", 4), (None, 5)], "key string, v int")
    hot = find_hot_keys(left, "key", LOW)
    values = {"hot": [1, 2], "k1": [3], "": [4]}
    expected = {
        "inner": [(i, k, v) for i, k in enumerate(keys) for v in values.get(k, [])],
        "left": [(i, k, v) for i, k in enumerate(keys) for v in values.get(k, [None])],
        "left_semi": [(i, k) for i, k in enumerate(keys) if k in values],
        "left_anti": [(i, k) for i, k in enumerate(keys) if k not in values],
    }[how]
    for some in (hot, find_hot_keys(left, "key", None)):
        found = join_tables(left, right, "key", how=how, hot=some)
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_rows_without_a_key_are_spread(spark):
    """A left join that shuffles deals rows without a key to many tasks."""
    left = spark.range(2_000).select("id", F.when(F.col("id") < 0, "a").alias("key"))
    right = spark.createDataFrame([("a", 1)], "key string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join_tables(left, right, "key", how="left")
        tasks = joined.select("v", F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hot_invoices_match_plain_summary(spark, small_tables):
    inputs = Inputs.from_folder(spark, small_tables)
    totals = jobs.paysheet_file_totals(spark, small_tables)
    hot = find_hot_keys(totals, "invoice_number", SkewPolicy(split_rows=1))
    assert hot
    rows = reconciliation.job_rows(inputs.priced(), inputs.clean_financials, inputs.clean_jobs)
    assert multiset(reconciliation.stocktake_summary(rows, totals, hot)) == multiset(
        reconciliation.stocktake_summary(rows, totals))
    assert multiset(reconciliation.paysheet_invoices_without_job(totals, rows, hot)) == multiset(
        reconciliation.paysheet_invoices_without_job(totals, rows))


def test_split_join_reads_only_needed_columns(spark, small_tables, capsys):
    inputs = Inputs.from_folder(spark, small_tables, skew=SkewPolicy(split_rows=50))
    reports.job_headcount(inputs.priced()).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("comments" in line for line in schemas)
