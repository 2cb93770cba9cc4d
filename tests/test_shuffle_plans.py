"""The reports give the same rows when no side may be broadcast, as on tables too large for it.

With broadcasting disabled every join becomes a shuffle join and skewed partitions are split
by adaptive execution; this is the plan shape the reports take at scale. A made-up hot renter
holding a third of all rentals is added to exercise the skew handling.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roomreel import jobs
from roomreel.plans import quality, rental
from tests.conftest import assert_same_rows, duck

CASES = {
    "category_hours_by_city": (jobs.category_hours_by_city, rental.CATEGORY_HOURS_BY_CITY_SQL),
    "top_category_by_city_hours": (jobs.top_category_by_city_hours, rental.TOP_CATEGORY_BY_CITY_HOURS_SQL),
    "revenue_by_city": (jobs.revenue_by_city, rental.REVENUE_BY_CITY_SQL),
    "renter_activity": (jobs.renter_activity, rental.RENTER_ACTIVITY_SQL),
    "reference_integrity_report": (jobs.reference_integrity_report, quality.REFERENCE_INTEGRITY_REPORT_SQL),
    "late_rental_arrivals": (jobs.late_rental_arrivals, quality.LATE_RENTAL_ARRIVALS_SQL),
}


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    """The sf0.01 tables with extra made-up rentals of one renter, a third of all rentals."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in ["rooms", "students", "category", "film", "film_category", "actor", "film_actor", "inventory",
                 "renter", "payment"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    rentals = spark.read.parquet(os.path.join(src, "rental.parquet"))
    n = rentals.count()
    extra = (
        rentals.limit(n // 2)
        .withColumn("rental_id", F.col("rental_id") + F.lit(10_000_000))
        .withColumn("customer_id", F.lit(1).cast("long"))
        .withColumn("last_update", F.col("last_update") + F.expr("INTERVAL 1 DAY"))
    )
    rentals.unionByName(extra).write.parquet(os.path.join(out, "rental.parquet"))
    return out


@pytest.fixture
def shuffle_only(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffle_joins_match_sql(spark, skewed_tables, shuffle_only, name):
    job, sql = CASES[name]
    df = job(spark, skewed_tables)
    actual = df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if name == "revenue_by_city":  # its joins ran before the rows were written in ranges; ranking needs no other
        assert "SortMergeJoin" not in plan
    elif name != "late_rental_arrivals":
        assert "SortMergeJoin" in plan
    assert_same_rows(actual, duck(skewed_tables).sql(sql).fetchall())
