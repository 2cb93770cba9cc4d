"""Rental hours kept current from a stream: equal to the batch report after every restart, in bounded storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roomreel import jobs
from roomreel.sources.tables import Tables
from roomreel.streaming import rental_stream
from roomreel.streaming.common import drain
from tests.conftest import assert_same_rows, data_root


def test_totals_follow_the_feed(spark, scratch, monkeypatch):
    monkeypatch.setattr(rental_stream, "KEPT_VERSIONS", 2)
    tables_dir = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, tables_dir)
    lookups = [t.get(x) for x in ("renter", "inventory", "film", "film_category", "category")]
    for delivery in range(2):  # each delivery is a new run of the query; copies of a rental fall into both
        part = t.get("rental").where(F.pmod(F.xxhash64("rental_id", "last_update"), F.lit(2)) == delivery)
        again = t.get("rental").where("rental_id % 50 = 0")
        part.unionByName(again).repartition(4).write.mode("append").parquet(f"{scratch}/feed")
        drain(rental_stream.start_category_hours(spark, f"{scratch}/feed", *lookups, f"{scratch}/out", f"{scratch}/checkpoint"))
        held = [name for name in os.listdir(f"{scratch}/out") if name.startswith("batch=")]
        assert len(held) <= 2 * (delivery + 1)
    assert_same_rows(rental_stream.category_hours_table(spark, f"{scratch}/out").collect(),
                     jobs.category_hours_by_city(spark, tables_dir).collect())
