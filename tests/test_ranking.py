"""Dense ranks agree with a plain window and follow changes of the tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomreel.operators.ranking import dense_rank, dense_rank_within, top_dense_rank

# Made-up metric values with ties and NULLs.
random.seed(7)
ROWS = [(i, random.choice([None, 0, 1, 2, 2, 3, 5, 8, 8, 13]) if i % 7 else None) for i in range(300)]


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("nulls_first", [True, False])
@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_rank_matches_window(spark, descending, nulls_first, partitions):
    df = spark.createDataFrame(ROWS, "id long, m long").repartition(5)
    col = F.col("m")
    order = (col.desc_nulls_first() if nulls_first else col.desc_nulls_last()) if descending else (
        col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    want = {r.id: r.r for r in df.withColumn("r", F.dense_rank().over(Window.orderBy(order))).collect()}
    got = {r.id: r.r for r in dense_rank(df, "m", "r", descending, nulls_first, partitions=partitions).collect()}
    assert got == want


def test_top_dense_rank_keeps_ties(spark):
    df = spark.createDataFrame(ROWS, "id long, m long")
    want = {r.id: r.r for r in df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("m").desc_nulls_last())))
            .where("r <= 3").collect()}
    got = {r.id: r.r for r in top_dense_rank(df, "m", 3, "r").collect()}
    assert got == want


def test_dense_rank_within_groups(spark):
    df = spark.createDataFrame([(i, i % 3, m) for i, m in ROWS], "id long, g long, m long")
    w = Window.partitionBy("g").orderBy(F.col("m").desc_nulls_last())
    want = {r.id: r.r for r in df.withColumn("r", F.dense_rank().over(w)).collect()}
    got = {r.id: r.r for r in dense_rank_within(df, ["g"], "m", "r").collect()}
    assert got == want


def test_ranking_sees_changed_tables(spark, scratch):
    path = f"{scratch}/spend"
    spark.createDataFrame([("a", 1), ("b", 2)], "name string, n long").write.parquet(path)
    assert top_dense_rank(spark.read.parquet(path), "n", 1).first().name == "b"
    spark.createDataFrame([("a", 5), ("b", 2)], "name string, n long").write.mode("overwrite").parquet(path)
    assert top_dense_rank(spark.read.parquet(path), "n", 1).first().name == "a"


def test_a_value_that_most_rows_share_is_split_over_ranges(spark):
    values = [0] * 3_000 + [None] * 700 + list(range(-40, 41)) * 3
    rows = spark.createDataFrame(list(enumerate(values)), "id long, m long")
    for descending in (True, False):
        for nulls_first in (True, False):
            known = sorted({v for v in values if v is not None}, reverse=descending)
            order = [None, *known] if nulls_first else [*known, None]
            ranked = dense_rank(rows, "m", descending=descending, nulls_first=nulls_first, partitions=7)
            assert {(r.m, r["rank"]) for r in ranked.collect()} == {(v, i) for i, v in enumerate(order, 1)}
            assert ranked.count() == len(values)
    assert dense_rank(rows.limit(0), "m").count() == 0
