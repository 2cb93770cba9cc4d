"""Every report and check against its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from roomreel import jobs
from roomreel.plans import housing, intake, quality, rental
from tests.conftest import assert_same_rows, dataset_dirs, duck

AS_OF = dt.date(2024, 2, 29)
AS_OF_SQL = "DATE '2024-02-29'"

CASES = {
    "room_occupancy": (jobs.room_occupancy, housing.ROOM_OCCUPANCY_SQL),
    "mixed_sex_rooms": (jobs.mixed_sex_rooms, housing.MIXED_SEX_ROOMS_SQL),
    "room_sex_breakdown": (jobs.room_sex_breakdown, housing.ROOM_SEX_BREAKDOWN_SQL),
    "films_per_category": (jobs.films_per_category, rental.FILMS_PER_CATEGORY_SQL),
    "unstocked_films": (jobs.unstocked_films, rental.UNSTOCKED_FILMS_SQL),
    "film_rental_counts": (jobs.film_rental_counts, rental.FILM_RENTAL_COUNTS_SQL),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category, rental.MONTHLY_REVENUE_BY_CATEGORY_SQL),
    "top_actors_in_category": (jobs.top_actors_in_category, rental.TOP_ACTORS_IN_CATEGORY_SQL),
    "actor_category_appearances": (jobs.actor_category_appearances, rental.ACTOR_CATEGORY_APPEARANCES_SQL),
    "renter_status_by_city": (jobs.renter_status_by_city, rental.RENTER_STATUS_BY_CITY_SQL),
    "city_pattern_filter": (jobs.city_pattern_filter, rental.CITY_PATTERN_FILTER_SQL),
    "top_category_by_city_hours": (jobs.top_category_by_city_hours, rental.TOP_CATEGORY_BY_CITY_HOURS_SQL),
    "category_hours_by_city": (jobs.category_hours_by_city, rental.CATEGORY_HOURS_BY_CITY_SQL),
    "revenue_by_city": (jobs.revenue_by_city, rental.REVENUE_BY_CITY_SQL),
    "renter_activity": (jobs.renter_activity, rental.RENTER_ACTIVITY_SQL),
    "top_renters_by_spend": (jobs.top_renters_by_spend, rental.TOP_RENTERS_BY_SPEND_SQL),
    "store_monthly_rentals": (jobs.store_monthly_rentals, rental.STORE_MONTHLY_RENTALS_SQL),
    "film_stock_gaps": (jobs.film_stock_gaps, rental.FILM_STOCK_GAPS_SQL),
    "rental_hours": (jobs.rental_hours, rental.RENTAL_HOURS_SQL),
    "rental_dedup": (jobs.rental_dedup, rental.RENTAL_DEDUP_SQL),
    "payment_dedup": (jobs.payment_dedup, rental.PAYMENT_DEDUP_SQL),
    "overdue_rentals": (jobs.overdue_rentals, rental.OVERDUE_RENTALS_SQL),
    "intake_unreadable_files": (jobs.intake_unreadable_files, intake.INTAKE_UNREADABLE_FILES_SQL),
    "json_value_text": (jobs.json_value_text, jobs.JSON_VALUE_TEXT_SQL),
    "xml_value_text": (jobs.xml_value_text, jobs.XML_VALUE_TEXT_SQL),
    "create_housing_tables": (jobs.create_housing_tables, jobs.CREATE_HOUSING_TABLES_SQL),
    "film_payback": (jobs.film_payback, rental.FILM_PAYBACK_SQL),
    "reference_integrity_report": (jobs.reference_integrity_report, quality.REFERENCE_INTEGRITY_REPORT_SQL),
    "housing_table_audit": (jobs.housing_table_audit, quality.HOUSING_TABLE_AUDIT_SQL),
    "late_rental_arrivals": (jobs.late_rental_arrivals, quality.LATE_RENTAL_ARRIVALS_SQL),
    "multi_category_films": (jobs.multi_category_films, quality.MULTI_CATEGORY_FILMS_SQL),
    "orphan_payments": (jobs.orphan_payments, quality.ORPHAN_PAYMENTS_SQL),
    "dangling_rental_copies": (jobs.dangling_rental_copies, quality.DANGLING_RENTAL_COPIES_SQL),
    "rental_time_anomalies": (jobs.rental_time_anomalies, quality.RENTAL_TIME_ANOMALIES_SQL),
    "unpaid_rentals": (jobs.unpaid_rentals, quality.UNPAID_RENTALS_SQL),
    "namesake_actors": (jobs.namesake_actors, quality.NAMESAKE_ACTORS_SQL),
    "city_namesakes": (jobs.city_namesakes, quality.CITY_NAMESAKES_SQL),
    "renter_active_anomalies": (jobs.renter_active_anomalies, quality.RENTER_ACTIVE_ANOMALIES_SQL),
    "renter_rental_share": (jobs.renter_rental_share, quality.RENTER_RENTAL_SHARE_SQL),
}

DATED_CASES = {
    "youngest_rooms": (jobs.youngest_rooms, housing.YOUNGEST_ROOMS_SQL),
    "widest_age_gap_rooms": (jobs.widest_age_gap_rooms, housing.WIDEST_AGE_GAP_ROOMS_SQL),
    "student_ages": (jobs.student_ages, housing.STUDENT_AGES_SQL),
    "room_age_profile": (jobs.room_age_profile, housing.ROOM_AGE_PROFILE_SQL),
}

ORDERED = {"room_occupancy", "unstocked_films", "youngest_rooms", "widest_age_gap_rooms"}


@pytest.mark.parametrize("tables_dir", dataset_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    actual = job(spark, tables_dir).collect()
    expected = duck(tables_dir).sql(sql).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("tables_dir", dataset_dirs())
@pytest.mark.parametrize("name", sorted(DATED_CASES))
def test_dated_matches_sql(spark, tables_dir, name):
    job, sql = DATED_CASES[name]
    actual = job(spark, tables_dir, as_of=AS_OF).collect()
    expected = duck(tables_dir).sql(sql.replace("{as_of}", AS_OF_SQL)).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
