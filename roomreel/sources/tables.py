"""Typed access to the stored housing and rental tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables folder. Readers
select only the columns a job needs so that the scan's ``ReadSchema`` stays narrow, and
filters written on the returned DataFrame are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

STUDENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("birthday", T.TimestampNTZType()),
    T.StructField("sex", T.StringType()),
    T.StructField("room", T.LongType()),
])

INTAKE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("entry_no", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("rental_date", T.TimestampNTZType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampNTZType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("staff_id", T.LongType()),
    T.StructField("rental_id", T.LongType()),
    T.StructField("amount", T.DecimalType(5, 2)),
    T.StructField("payment_date", T.TimestampNTZType()),
])

HOUSING_TABLES = ("rooms", "students")
RENTAL_TABLES = ("category", "film", "film_category", "actor", "film_actor", "inventory",
                 "renter", "rental", "payment")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


@dataclass
class Tables:
    """The stored tables of one tables folder; nothing is scanned until an action runs."""

    spark: SparkSession
    tables_dir: str

    def get(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, columns)

    def register_views(self, names=HOUSING_TABLES + RENTAL_TABLES) -> None:
        """Expose the tables as temporary views for SQL callers."""
        for name in names:
            read_table(self.spark, self.tables_dir, name).createOrReplaceTempView(name)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create ``rooms`` and ``students`` in ``tables_dir`` when absent; leave existing ones untouched.

    Returns one row per table with its row count after the step (0 for a table just created).
    """
    from roomreel.sinks.housing_store import path_exists
    counts = []
    for name, schema in (("rooms", ROOMS_SCHEMA), ("students", STUDENTS_SCHEMA)):
        path = table_path(tables_dir, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        counts.append(spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("long").alias("row_count")))
    return counts[0].unionByName(counts[1])
