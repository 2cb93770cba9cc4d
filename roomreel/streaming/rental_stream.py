"""Streaming jobs over the rental and payment feeds.

* ``start_rental_dedup`` keeps each rental once, however far apart its copies arrive.
* ``start_category_hours`` keeps rental hours per city and category name current.
* ``start_hourly_counts`` keeps rentals per hour of rental time current, late rows included.
* ``start_watermarked_hourly_counts`` finalises each hour once a lateness bound has passed
  and drops rows arriving later than that.
* ``start_payment_revenue`` keeps revenue per category name current.

Hours per category are summed batch by batch and added to the stored totals. The other running
totals are kept in Spark's aggregation state and written whole (``complete`` mode). Either way the
output table equals the batch report over everything received so far. Static dimensions are joined
per batch (stream-static joins); the payment attribution table is written once to the shared work
folder so that each batch joins a single prepared table instead of re-deduplicating the rental table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomreel.functions.dates import micros_to_hours
from roomreel.operators.attribution import film_category_names, rental_hours_by_customer_film
from roomreel.operators.dedup import distinct_rentals
from roomreel.sinks.housing_store import path_exists
from roomreel.sources.tables import PAYMENT_SCHEMA, RENTAL_SCHEMA
from roomreel.streaming.common import batch_path, feed_stream, remove_folder, use_rocksdb_state

MONEY = "decimal(15,2)"
CATEGORY_HOURS = "city string, category_name string, micros decimal(38,0), rentals long"
#: Versions of a table that a running query leaves for readers.
KEPT_VERSIONS = 5


def _append_batches(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))
    return write


def _replace_table(output_dir: str):
    """Write a batch as the table's new version, then point readers to it.

    A run removes the versions that it wrote itself, but for the last `KEPT_VERSIONS`, so storage
    stays bounded over many batches and a reader has as many batches' time to finish.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(output_dir, batch_id)
        batch.write.mode("overwrite").parquet(path)
        batch.sparkSession.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            f"{output_dir.rstrip('/')}/_latest/batch={batch_id:012d}")
        written.append(path)
        while len(written) > KEPT_VERSIONS:
            remove_folder(batch.sparkSession, written.pop(0))
    return write


def read_appended(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """All batches written by an appending stream."""
    return spark.read.schema(schema).parquet(f"{output_dir.rstrip('/')}/batch=*")


def read_latest(spark: SparkSession, output_dir: str, schema, before: int | None = None) -> DataFrame:
    """The table as the most recent batch left it, or the last one ``before`` a batch (empty without any)."""
    root = output_dir.rstrip("/")
    if before is not None and not path_exists(spark, f"{root}/_latest"):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema("batch long").parquet(f"{root}/_latest")
    latest = (versions if before is None else versions.where(F.col("batch") < before)).agg(F.max("batch")).first()[0]
    if latest is None and before is not None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, latest))


def start_rental_dedup(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Write each batch's first-seen rentals under ``output_dir``."""
    use_rocksdb_state(spark)
    rentals = feed_stream(spark, feed_dir, RENTAL_SCHEMA, files_per_batch).dropDuplicates(["rental_id"])
    return (rentals.writeStream.foreachBatch(_append_batches(output_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_category_hours(spark: SparkSession, feed_dir: str, renter: DataFrame, inventory: DataFrame,
                         film: DataFrame, film_category: DataFrame, category: DataFrame, output_dir: str,
                         checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``city, category_name, micros, rentals`` current under ``output_dir``.

    Each batch is summed per renter and film before any other join and then added to the stored totals,
    so an account with a large share of all rentals adds one row for each of its films. A batch that runs
    again after a stop starts from the totals before it.
    """
    use_rocksdb_state(spark)
    replace = _replace_table(output_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The lookups belong to the caller's session, the stored totals are read in the same one.
        new = (
            rental_hours_by_customer_film(batch, inventory)
            .join(renter.select("customer_id", "city"), "customer_id")
            .join(film_category_names(film, film_category, category), "film_id")
            .select("city", "category_name", (F.col("micros") * F.col("weight")).cast("decimal(38,0)").alias("micros"), "rentals")
        )
        stored = read_latest(batch.sparkSession, output_dir, CATEGORY_HOURS, before=batch_id)
        replace(stored.unionByName(new).groupBy("city", "category_name").agg(
            F.sum("micros").alias("micros"), F.sum("rentals").alias("rentals")), batch_id)

    rentals = feed_stream(spark, feed_dir, RENTAL_SCHEMA, files_per_batch).dropDuplicates(["rental_id"])
    return (rentals.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def category_hours_table(spark: SparkSession, output_dir: str) -> DataFrame:
    t = read_latest(spark, output_dir, CATEGORY_HOURS)
    return t.select("city", "category_name", micros_to_hours(F.col("micros")).alias("rental_hours"),
                    F.col("rentals").cast("long"))


def start_hourly_counts(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Keep rentals per one-hour window of ``rental_date`` current; late rows still count."""
    use_rocksdb_state(spark)
    rentals = feed_stream(spark, feed_dir, RENTAL_SCHEMA, files_per_batch).dropDuplicates(["rental_id"])
    counts = rentals.groupBy(F.window("rental_date", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("rentals"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rentals")
    return (out.writeStream.outputMode("complete").foreachBatch(_replace_table(output_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_watermarked_hourly_counts(spark: SparkSession, feed_dir: str, output_dir: str, checkpoint: str,
                                    lateness: str = "7 days", files_per_batch: int = 1) -> StreamingQuery:
    """Emit each hour's rental count once the watermark (latest rental time minus ``lateness``) passes it.

    Rows older than the watermark when they arrive are dropped, and duplicate deliveries are
    removed within the same bound, so all state is bounded by the lateness window.
    """
    use_rocksdb_state(spark)
    rentals = (
        feed_stream(spark, feed_dir, RENTAL_SCHEMA, files_per_batch)
        .withColumn("event_time", F.col("rental_date").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["rental_id"])
    )
    counts = rentals.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("rentals"))
    out = counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "rentals")
    return (out.writeStream.outputMode("append").foreachBatch(_append_batches(output_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def payment_attribution(rental: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                        category: DataFrame) -> DataFrame:
    """``rental_id -> (category_name, weight)`` for every distinct rental with an existing copy and film."""
    names = film_category_names(film, film_category, category)
    return (
        distinct_rentals(rental.select("rental_id", "inventory_id"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(names, "film_id")
        .select("rental_id", "category_name", "weight")
    )


def start_payment_revenue(spark: SparkSession, feed_dir: str, attribution: DataFrame, output_dir: str,
                          checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Keep ``name, money_spent`` current under ``output_dir`` as payments arrive."""
    use_rocksdb_state(spark)
    payments = feed_stream(spark, feed_dir, PAYMENT_SCHEMA, files_per_batch).dropDuplicates(["payment_id"])
    totals = (
        payments.select("rental_id", "amount").join(attribution, "rental_id")
        .groupBy(F.col("category_name").alias("name"))
        .agg(F.sum(F.col("amount") * F.col("weight")).cast(MONEY).alias("money_spent"))
    )
    return (totals.writeStream.outputMode("complete").foreachBatch(_replace_table(output_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
