"""The range-partitioned running maximum equals a single ordered window, bursts and ties included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomreel.operators.arrival import running_max_before

# Made-up arrivals: a burst of 300 rows in one second, repeated copies and scattered rows.
random.seed(11)
BASE = dt.datetime(2024, 1, 1)
ROWS = [(i, BASE + dt.timedelta(days=random.randint(0, 60)), BASE + dt.timedelta(seconds=5)) for i in range(300)]
ROWS += [(1000 + i, BASE + dt.timedelta(days=random.randint(0, 60)),
          BASE + dt.timedelta(hours=random.randint(0, 2000))) for i in range(300)]
ROWS += ROWS[:20]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_running_max_matches_window(spark, partitions):
    df = spark.createDataFrame(ROWS, "id long, v timestamp_ntz, arrived timestamp_ntz")
    w = Window.orderBy("arrived", "id").rowsBetween(Window.unboundedPreceding, -1)
    key = lambda r: (r.id, r.arrived, r.m is None, r.m or BASE)
    want = sorted(map(key, df.withColumn("m", F.max("v").over(w)).collect()))
    got = sorted(map(key, running_max_before(df, "v", ["arrived", "id"], out="m", partitions=partitions).collect()))
    assert got == want
