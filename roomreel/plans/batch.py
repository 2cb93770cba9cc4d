"""Report batches: run named reports or caller SQL and export each result to its own file.

A batch is an ordered set of named reports. Each report is one Spark job that renders and
writes its own documents (``roomreel.sinks.export``); nothing is collected on the driver
except each report's row count. One failing report is recorded as ``failed`` and the
remaining reports still run. The status table returned is one row per report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.plans import housing, rental
from roomreel.session import materialize
from roomreel.sinks.export import SUPPORTED_FORMATS, export
from roomreel.sinks.housing_store import HousingStore
from roomreel.sources.tables import HOUSING_TABLES, RENTAL_TABLES, Tables

LOG = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

# File names of the housing and rental report sets, in their running order.
HOUSING_REPORT_NAMES = [
    "rooms_with_students_counts",
    "five_rooms_with_the_smallest_average_age",
    "five_rooms_with_the_largest_age_difference",
    "rooms_with_mixed_sex_students",
]
RENTAL_REPORT_NAMES = [
    "number_of_movies_in_each_category",
    "top_10_actors_with_most_rented_films",
    "category_with_most_money_spent_on",
    "films_that_are_not_in_inventory",
    "most_appearing_actors_in_children_movies",
    "number_of_active_and_inactive_customers_by_cities",
    "category_with_most_rental_hours_by_city",
]


def _computed(report: DataFrame) -> DataFrame:
    """The finished rows in their order, so that a report that fails leaves its earlier file alone."""
    place = "_place"
    rows = materialize(report.withColumn(place, F.monotonically_increasing_id()), "report")
    return rows.orderBy(place).drop(place)


def run_reports(spark: SparkSession, reports: list[tuple[str, Callable[[], DataFrame]]], fmt: str,
                output: str) -> DataFrame:
    """Build and export each named report to ``<output>/<name>.<fmt>``; one status row per report."""
    rows = []
    supported = fmt.lower() in SUPPORTED_FORMATS
    for name, build in reports:
        path = f"{output.rstrip('/')}/{name}.{fmt}"
        if not supported:
            rows.append((name, path, "failed", None))
            continue
        try:
            written = export(_computed(build()), fmt, path)
            rows.append((name, path, "ok", written))
        except Exception:
            LOG.exception("report %s failed", name)
            rows.append((name, path, "failed", None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def housing_reports(rooms: DataFrame, students: DataFrame, as_of: dt.date) -> list[tuple[str, Callable]]:
    builders = [
        lambda: housing.room_occupancy(rooms, students),
        lambda: housing.youngest_rooms(rooms, students, as_of),
        lambda: housing.widest_age_gap_rooms(rooms, students, as_of),
        lambda: housing.mixed_sex_rooms(rooms, students),
    ]
    return list(zip(HOUSING_REPORT_NAMES, builders))


def rental_reports(t: Tables) -> list[tuple[str, Callable]]:
    builders = [
        lambda: rental.films_per_category(t.get("category"), t.get("film_category")),
        lambda: rental.most_rented_actors(t.get("actor"), t.get("film_actor"), t.get("film"), t.get("inventory"),
                                          t.get("rental")),
        lambda: rental.top_revenue_category(t.get("payment"), t.get("rental"), t.get("inventory"), t.get("film"),
                                            t.get("film_category"), t.get("category")),
        lambda: rental.unstocked_films(t.get("film"), t.get("inventory")),
        lambda: rental.top_actors_in_category(t.get("actor"), t.get("film_actor"), t.get("film"),
                                              t.get("film_category"), t.get("category")),
        lambda: rental.renter_status_by_city(t.get("renter")),
        lambda: rental.top_category_by_city_hours(t.get("renter"), t.get("rental"), t.get("inventory"), t.get("film"),
                                                  t.get("film_category"), t.get("category")),
    ]
    return list(zip(RENTAL_REPORT_NAMES, builders))


# SQL functions for caller SQL: completed years of age and exact elapsed hours, the same
# rules as ``roomreel.functions.dates`` written in Spark SQL. They are inlined by the
# optimizer like any expression; no Python runs per row.
_DAY_KEY = ("((month({t}) * 100 + day({t})) * 86400000000 + hour({t}) * 3600000000"
            " + CAST(minute({t}) AS BIGINT) * 60000000 + CAST(extract(SECOND FROM {t}) * 1000000 AS BIGINT))")
_WALL_CLOCK = ("(CAST(datediff(to_date({t}), DATE'1970-01-01') AS BIGINT) * 86400000000 + hour({t}) * 3600000000"
               " + CAST(minute({t}) AS BIGINT) * 60000000 + CAST(extract(SECOND FROM {t}) * 1000000 AS BIGINT))")
SQL_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION age_years(birthday TIMESTAMP_NTZ, as_of DATE) RETURNS BIGINT RETURN "
    "CASE WHEN birthday IS NULL THEN NULL "
    "WHEN birthday <= CAST(as_of AS TIMESTAMP_NTZ) THEN CAST(year(as_of) - year(birthday) AS BIGINT) - "
    "CASE WHEN " + _DAY_KEY.format(t="birthday") + " > " + _DAY_KEY.format(t="CAST(as_of AS TIMESTAMP_NTZ)")
    + " THEN 1 ELSE 0 END "
    "ELSE CAST(year(as_of) - year(birthday) AS BIGINT) + "
    "CASE WHEN " + _DAY_KEY.format(t="CAST(as_of AS TIMESTAMP_NTZ)") + " > " + _DAY_KEY.format(t="birthday")
    + " THEN 1 ELSE 0 END END",
    "CREATE OR REPLACE TEMPORARY FUNCTION elapsed_hours(start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ) "
    "RETURNS DOUBLE RETURN CAST(" + _WALL_CLOCK.format(t="end_time") + " - " + _WALL_CLOCK.format(t="start_time")
    + " AS DOUBLE) / 3600000000.0",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``age_years(birthday, as_of)`` and ``elapsed_hours(start, end)`` for caller SQL."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)


def register_tables(spark: SparkSession, tables_dir: str, names=HOUSING_TABLES + RENTAL_TABLES) -> None:
    """Expose the stored tables as temporary views, and the age and hours functions, to caller SQL."""
    Tables(spark, tables_dir).register_views(names)
    register_sql_functions(spark)


def register_store(store: HousingStore) -> None:
    """Expose the loaded tables of a housing store as ``rooms`` and ``students`` to caller SQL."""
    store.rooms().createOrReplaceTempView("rooms")
    store.students().createOrReplaceTempView("students")
    register_sql_functions(store.spark)


def sql_query(spark: SparkSession, query: str, params: dict | None = None) -> DataFrame:
    """Run a caller's SELECT in Spark SQL, with ``:name`` parameters bound from ``params``."""
    return spark.sql(query, args=params or None)


def named_queries(queries: list[tuple[str, str]]) -> dict[str, str]:
    """Ordered name-to-SQL mapping; a repeated name replaces the earlier query and keeps its place."""
    mapping: dict[str, str] = {}
    for name, text in queries:
        mapping[name] = text
    return mapping


def run_named_queries(spark: SparkSession, queries: list[tuple[str, str]], fmt: str, output: str,
                      params: dict | None = None) -> DataFrame:
    """Run each named SELECT and export it; a query that fails to parse or run is ``failed``."""
    reports = [(name, (lambda text=text: sql_query(spark, text, params))) for name, text in
               named_queries(queries).items()]
    return run_reports(spark, reports, fmt, output)
