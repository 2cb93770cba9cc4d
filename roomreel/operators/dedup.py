"""Collapse re-delivered feed rows.

The rental and payment feeds deliver some rows twice; rows sharing their id are exact
copies, so keeping any one of them per id is exact. ``dropDuplicates`` on the id is a
hash aggregate: each task first drops the copies it holds (map-side), then one shuffle on
the id removes the rest. Its output is hash-partitioned on the id, which a later join or
aggregation on the same id reuses without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key``; all other columns are carried unchanged."""
    return df.dropDuplicates([key])


def distinct_rentals(rental: DataFrame) -> DataFrame:
    """Each rental once, whatever number of times the feed delivered it."""
    return distinct_by_key(rental, "rental_id")


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment once, null amounts kept."""
    return distinct_by_key(payment, "payment_id")
