"""Tie-aware dense ranking that never funnels every group through one task.

A plain ``dense_rank().over(Window.orderBy(m))`` without a partition key moves every row
to a single partition. The helpers below avoid that:

* ``top_dense_rank`` keeps the best ``n`` distinct values. Their selection is a
  ``TakeOrderedAndProject`` (per-partition top-n, then a merge of at most
  ``n x partitions`` values), and the rank table it produces has at most ``n`` rows, so
  broadcasting it is safe at any scale.
* ``dense_rank`` ranks all rows. They are range-partitioned by value, and then by their other columns,
  so a value that very many rows share is spread over several ranges. Each range ranks its own rows; a
  table with one row per range tells how many values the earlier ranges hold, and whether the first one
  goes on from the range before. No rows are joined on the ranked value.

NULL is one value, placed first or last as asked; where top ranks are joined back, null-safe equality
keeps the rank of NULL metrics. The ranked rows are written once to the shared checkpoint folder, so
the ranking and its summary share one computation of the (usually expensive) aggregate, and a later
call computes it anew from the tables as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from roomreel.session import materialize

_VALUE = "_rank_value"


def _order(col: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def top_dense_rank(df: DataFrame, metric: str, n: int, rank_col: str = "rank", descending: bool = True,
                   nulls_first: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``metric`` is among its ``n`` best distinct values, with their dense rank."""
    df = materialize(df, "ranked_rows")
    values = df.select(F.col(metric).alias(_VALUE)).distinct()
    best = values.orderBy(_order(F.col(_VALUE), descending, nulls_first)).limit(n)
    ranked = best.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(_order(F.col(_VALUE), descending, nulls_first))).cast("long"))
    return df.join(F.broadcast(ranked), df[metric].eqNullSafe(ranked[_VALUE])).drop(_VALUE)


def dense_rank(df: DataFrame, metric: str, rank_col: str = "rank", descending: bool = True,
               nulls_first: bool = False, partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with the dense rank of its ``metric`` over the whole DataFrame.

    The rows are ranked in ``partitions`` ranges (by default as many as shuffle partitions), so the
    work spreads over all tasks, also if most rows share one value.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _order(F.col(metric), descending, nulls_first)
    # Ties are spread by what else the rows hold, which stays the same if a task runs again.
    others = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, AtomicType)]
    ranged = df.repartitionByRange(partitions, order, F.xxhash64(*others)).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ranked_rows")
    ranked = ranged.withColumn("_place", F.dense_rank().over(Window.partitionBy("_range").orderBy(order)))

    ranges = ranked.groupBy("_range").agg(
        F.max("_place").alias("values"), F.min_by(F.struct(metric), "_place").alias("first"), F.max_by(F.struct(metric), "_place").alias("last"))
    along = Window.orderBy("_range")
    goes_on = F.coalesce(F.col("first").eqNullSafe(F.lag("last").over(along)), F.lit(False)).cast("long")
    earlier = F.coalesce(F.sum("values").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = ranges.select("_range", earlier.alias("earlier"), goes_on.alias("goes_on")).select(
        "_range", (F.col("earlier") - F.sum("goes_on").over(along)).alias("_shift"))
    return ranked.join(F.broadcast(shifts), "_range").withColumn(
        rank_col, (F.col("_shift") + F.col("_place")).cast("long")).drop("_range", "_place", "_shift")


def dense_rank_within(df: DataFrame, partition_by: list[str], metric: str, rank_col: str = "rank",
                      descending: bool = True, nulls_first: bool = False) -> DataFrame:
    """Dense rank of ``metric`` inside each ``partition_by`` group.

    Only the distinct ``(group, metric)`` pairs pass through the window, so a large group
    costs as many window rows as it has distinct metric values, not as many rows.
    """
    keys = partition_by + [metric]
    df = materialize(df, "ranked_rows")
    values = df.select(*keys).distinct()
    w = Window.partitionBy(*partition_by).orderBy(_order(F.col(metric), descending, nulls_first))
    ranked = values.withColumn(rank_col, F.dense_rank().over(w).cast("long"))
    ranked = ranked.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [df[k] == F.col(f"_r_{k}") for k in partition_by] + [df[metric].eqNullSafe(F.col(f"_r_{metric}"))]
    return df.join(ranked, cond, "left").drop(*[f"_r_{k}" for k in keys])
