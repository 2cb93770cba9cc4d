"""One wide table of all rentals, kept by month and refreshed with later deliveries.

Layout under one root folder::

    rentals/version=<id>/month=<first day>/   the wide rows
    charges/version=<id>/month=<first day>/   payments already counted in those rows
    waiting/version=<id>/                     payments whose rental hasn't been delivered yet
    manifests/number=<n>/                     which version of every month is valid; written last

A refresh finds the months that its rentals and payments really change, writes these months anew under
a version of its own and then one manifest. Readers take the newest manifest, so they see all months
before a refresh or all after it, and a stopped refresh leaves nothing visible. Rows that were
delivered before change nothing, so a refresh can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.functions.dates import elapsed_hours, month_start
from roomreel.operators.dedup import distinct_payments, distinct_rentals
from roomreel.session import materialize
from roomreel.sinks.housing_store import path_exists

MONEY = "decimal(15,2)"
MART_COLUMNS = ["rental_id", "month", "rental_date", "hours", "customer_id", "city", "store_id", "film_id", "title",
                "categories", "payments", "paid"]
MART_SCHEMA = ("rental_id long, rental_date timestamp_ntz, hours double, customer_id long, city string, store_id long, "
               f"film_id long, title string, categories array<string>, payments long, paid {MONEY}")
CHARGE_SCHEMA = "payment_id long, rental_id long, amount decimal(5,2)"
PLACE_SCHEMA = "version string, month date"
MANIFEST_SCHEMA = "month date, version string, first_id long, last_id long"


@dataclass
class Lookups:
    """The tables that rentals are looked up in."""

    renter: DataFrame
    inventory: DataFrame
    film: DataFrame
    film_category: DataFrame
    category: DataFrame

    def copies(self) -> DataFrame:
        """``inventory_id``, ``store_id``, ``film_id``, ``title`` and sorted ``categories`` of every copy."""
        names = (self.film_category.select("film_id", "category_id").distinct()
                 .join(self.category.select("category_id", "name"), "category_id")
                 .groupBy("film_id").agg(F.sort_array(F.collect_list("name")).alias("categories")))
        films = self.film.select("film_id", "title").join(names, "film_id", "left")
        return self.inventory.select("inventory_id", "store_id", "film_id").join(films, "film_id", "left")


class RentalMart:
    """Handle on the rental mart at ``root``. One refresh runs at a time; readers need not wait."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifest(self) -> tuple[int, list]:
        """Number and rows of the newest manifest: one for each month, and one without month for waiting payments."""
        path = f"{self.root}/manifests"
        if not path_exists(self.spark, path):
            return 0, []
        manifests = self.spark.read.schema(f"{MANIFEST_SCHEMA}, number long").parquet(path)
        newest = manifests.agg(F.max("number")).first()[0]
        return newest or 0, manifests.where(F.col("number") == newest).collect()

    def _stored(self, folder: str, schema: str, entries: list) -> DataFrame:
        """The rows of some manifest entries; only their partitions are read."""
        if not entries:
            return self.spark.createDataFrame([], f"{schema}, month date")
        months: dict[str, list] = {}
        for entry in entries:
            months.setdefault(entry["version"], []).append(entry["month"])
        chosen = reduce(lambda x, y: x | y, [(F.col("version") == v) & F.col("month").isin(m) for v, m in months.items()])
        return self.spark.read.schema(f"{schema}, {PLACE_SCHEMA}").parquet(f"{self.root}/{folder}").where(chosen).drop("version")

    def _waiting(self, entries: list) -> DataFrame:
        version = next((e["version"] for e in entries if e["month"] is None), None)
        if version is None:
            return self.spark.createDataFrame([], CHARGE_SCHEMA)
        return self.spark.read.schema(CHARGE_SCHEMA).parquet(f"{self.root}/waiting/version={version}")

    def rows(self) -> DataFrame:
        """The wide table as the newest refresh left it."""
        months = [e for e in self._manifest()[1] if e["month"] is not None]
        return self._stored("rentals", MART_SCHEMA, months).select(*MART_COLUMNS)

    def refresh(self, rental: DataFrame, payment: DataFrame, lookups: Lookups) -> list[dt.date]:
        """Add delivered rentals and payments; return the months that were written anew.

        Rows may be repeated, late, or known already. A payment may come before its rental: it waits.
        What ``lookups`` says counts for the rentals that are new; stored ones keep what they have.
        """
        number, entries = self._manifest()
        months = [e for e in entries if e["month"] is not None]

        fresh = distinct_rentals(rental).withColumn("month", month_start("rental_date"))
        due = {row[0] for row in fresh.select("month").distinct().collect()} if months else set()
        known = self._stored("rentals", MART_SCHEMA, [e for e in months if e["month"] in due])
        added = materialize(self._wide(fresh.join(known.select("rental_id"), "rental_id", "left_anti"), lookups), "mart_added")

        paid = distinct_payments(payment).select("payment_id", "rental_id", F.col("amount").cast("decimal(5,2)").alias("amount"))
        waited = self._waiting(entries)
        paid = materialize(paid.join(waited.select("payment_id"), "payment_id", "left_anti"), "mart_payments")
        # Only months whose range of rental ids holds one that was paid for can know the rental.
        holds = [F.max(F.col("rental_id").between(e["first_id"], e["last_id"])) for e in months]
        hits = paid.agg(*holds).first() if months else []
        possible = [e for e, hit in zip(months, hits) if hit]
        places = self._stored("rentals", MART_SCHEMA, possible).select("rental_id", "month").unionByName(
            added.select("rental_id", "month"))
        counted = self._stored("charges", CHARGE_SCHEMA, possible).select("payment_id")
        new = paid.join(counted, "payment_id", "left_anti").unionByName(waited)
        charges = materialize(new.join(places, "rental_id", "left").select("payment_id", "rental_id", "amount", "month"), "mart_charges")

        changed = added.select("month").unionByName(charges.where(F.col("month").isNotNull()).select("month"))
        changed = sorted(row[0] for row in changed.distinct().collect())
        still = charges.where(F.col("month").isNull()).drop("month")
        if not changed and still.count() == waited.count():
            return []
        self._write(number + 1, entries, changed, added, charges, still)
        return changed

    def _wide(self, rentals: DataFrame, lookups: Lookups) -> DataFrame:
        """New rentals with everything that is looked up, and no payments yet."""
        return (
            rentals.withColumn("hours", elapsed_hours("rental_date", "return_date"))
            .join(lookups.copies(), "inventory_id", "left")
            .join(lookups.renter.select("customer_id", "city"), "customer_id", "left")
            .withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
            .withColumn("payments", F.lit(0).cast("long")).withColumn("paid", F.lit(None).cast(MONEY)).select(*MART_COLUMNS)
        )

    def _write(self, number: int, entries: list, changed: list[dt.date], added: DataFrame, charges: DataFrame,
               still: DataFrame) -> None:
        version = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        old = [e for e in entries if e["month"] in changed]
        sums = charges.where(F.col("month").isNotNull()).groupBy("rental_id").agg(
            F.count("*").alias("more"), F.sum("amount").alias("sum"))
        rows = self._stored("rentals", MART_SCHEMA, old).select(*MART_COLUMNS).unionByName(added).join(sums, "rental_id", "left")
        rows = rows.withColumn("payments", F.col("payments") + F.coalesce("more", F.lit(0))).withColumn(
            "paid", F.coalesce(F.col("paid") + F.col("sum"), "paid", "sum").cast(MONEY)).select(*MART_COLUMNS)
        rows.write.partitionBy("month").parquet(f"{self.root}/rentals/version={version}")
        self._stored("charges", CHARGE_SCHEMA, old).unionByName(charges.where(F.col("month").isNotNull())).write.partitionBy(
            "month").parquet(f"{self.root}/charges/version={version}")
        still.write.parquet(f"{self.root}/waiting/version={version}")

        # One row for each month.
        written = self.spark.read.schema(f"{MART_SCHEMA}, month date").parquet(f"{self.root}/rentals/version={version}")
        ranges = written.groupBy("month").agg(F.min("rental_id"), F.max("rental_id")).collect()
        kept = [tuple(e[:4]) for e in entries if e["month"] is not None and e["month"] not in changed]
        manifest = [*kept, *[(month, version, first, last) for month, first, last in ranges], (None, version, None, None)]
        self.spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{self.root}/manifests/number={number}")
