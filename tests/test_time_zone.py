"""Results do not depend on the session time zone: all times are wall-clock (timestamp_ntz)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from roomreel import jobs
from tests.conftest import assert_same_rows

QUERIES = ["student_ages", "validate_student_records", "late_rental_arrivals", "rental_hours", "overdue_rentals",
           "category_hours_by_city", "top_category_by_city_hours", "rental_time_anomalies",
           "store_monthly_rentals", "json_value_text", "xml_value_text"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_another_time_zone(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kwargs = {"as_of": dt.date(2024, 2, 29)} if name == "student_ages" else {}
    before = getattr(jobs, name)(spark, d, **kwargs).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = getattr(jobs, name)(spark, d, **kwargs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(after, before)
