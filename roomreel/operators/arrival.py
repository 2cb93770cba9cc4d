"""Arrival-order scans without a single-partition window.

"The largest value seen so far in arrival order" is a running maximum over one global
order. A window over the whole table would send every row to one task, and grouping rows by
arrival hour would still put a burst of deliveries into one task. Instead the rows are
range-partitioned on the full arrival order (the sampler splits even a single busy second
between partitions, because the order includes the row id) and written once; then

* each partition's running maximum is an ordinary window over that partition only, and
* the maximum of all earlier partitions comes from a table with one row per partition.

Together they give the exact global running maximum with every task holding one balanced
range of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.session import materialize


def running_max_before(df: DataFrame, value: str, order_by: list[str], out: str = "max_before",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in ``order_by`` order.

    Rows equal in every ``order_by`` column are taken in an arbitrary but consistent order.
    The first row gets NULL.
    """
    spark = df.sparkSession
    if partitions is None:
        # Whole ranges are dealt to tasks by hash, which evens out only with several for each task.
        partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in order_by]
    # The partition of every row must be the same for the per-partition maxima and for the
    # rows they are joined back to, so the range-partitioned rows are written once.
    placed = materialize(
        df.repartitionByRange(partitions, *ordered).withColumn("_part", F.spark_partition_id()), "arrival_ranges")
    per_part = placed.groupBy("_part").agg(F.max(value).alias("_part_max"))
    earlier = per_part.select(
        "_part",
        F.max("_part_max").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_earlier_max"),
    )
    inside = Window.partitionBy("_part").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_inside_max", F.max(value).over(inside))
        .join(F.broadcast(earlier), "_part", "left")
        .withColumn(out, F.greatest("_earlier_max", "_inside_max"))
        .drop("_part", "_earlier_max", "_inside_max")
    )
