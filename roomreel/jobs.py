"""Job entry points: read a folder of stored tables and run one report or check.

Every function here takes ``(spark, tables_dir)`` -- a session and the folder holding the
``<table>.parquet`` datasets -- and returns a lazy DataFrame. Optional keyword arguments
carry the report parameters (``as_of``, thresholds, category name) with their defaults.
Jobs that write files (exports, loads, streams) put them in a fresh folder under the
session's shared checkpoint folder unless a target is given.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.functions.dates import resolve_as_of
from roomreel.functions.values import json_value, xml_value
from roomreel.operators.dedup import distinct_payments, distinct_rentals
from roomreel.plans import approx, batch, housing, intake, model, movements, quality, recommend, rental
from roomreel.session import materialize, new_work_dir
from roomreel.sinks import export
from roomreel.sinks.housing_store import HousingStore
from roomreel.sinks.rental_mart import Lookups, RentalMart
from roomreel.sources.intake_files import read_intake_files
from roomreel.sources.tables import Tables, create_tables

RENTAL_COLS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Housing reports ---------------------------------------------------------------------

def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per room, empty rooms as 0, in room id order: ``id, name, students_count``."""
    t = _t(spark, tables_dir)
    return housing.room_occupancy(t.get("rooms"), t.get("students", ["id", "room"]))


def youngest_rooms(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ``limit`` rooms with the lowest mean whole-year age; rooms without ages sort last."""
    t = _t(spark, tables_dir)
    return housing.youngest_rooms(t.get("rooms"), t.get("students", ["id", "birthday", "room"]),
                                  resolve_as_of(spark, as_of))


def widest_age_gap_rooms(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The ``limit`` occupied rooms with the largest oldest-minus-youngest gap; undated rooms (NULL) first."""
    t = _t(spark, tables_dir)
    return housing.widest_age_gap_rooms(t.get("rooms"), t.get("students", ["id", "birthday", "room"]),
                                        resolve_as_of(spark, as_of))


def mixed_sex_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms whose students carry at least two distinct non-null ``sex`` values: ``id, name``."""
    t = _t(spark, tables_dir)
    return housing.mixed_sex_rooms(t.get("rooms"), t.get("students", ["id", "sex", "room"]))


def student_ages(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each student's ``age_years`` at midnight of ``as_of``: ``id, room, age_years``."""
    t = _t(spark, tables_dir)
    return housing.student_ages(t.get("students", ["id", "birthday", "room"]), resolve_as_of(spark, as_of))


def room_age_profile(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per room: ``students`` count, ``min_age``, ``max_age`` and ``mean_age`` over dated students."""
    t = _t(spark, tables_dir)
    return housing.room_age_profile(t.get("rooms"), t.get("students"), resolve_as_of(spark, as_of))


def room_sex_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room: students recorded exactly ``M``, exactly ``F``, and anything else (NULL included)."""
    t = _t(spark, tables_dir)
    return housing.room_sex_breakdown(t.get("rooms"), t.get("students", ["id", "sex", "room"]))


def room_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ``rows`` rooms, unchanged, as a quick look at the table."""
    return housing.room_preview(_t(spark, tables_dir).get("rooms"))


# Rental reports ----------------------------------------------------------------------

def films_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film assignments per category name, largest first; names without films show 0."""
    t = _t(spark, tables_dir)
    return rental.films_per_category(t.get("category"), t.get("film_category"))


def most_rented_actors(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Actors whose rental count is among the ``top`` largest distinct counts; namesakes stay apart."""
    t = _t(spark, tables_dir)
    return rental.most_rented_actors(t.get("actor"), t.get("film_actor"), t.get("film"), t.get("inventory"),
                                     t.get("rental"), top)


def actor_rental_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every actor's rental count with its dense rank (1 = most rented)."""
    t = _t(spark, tables_dir)
    return rental.actor_rental_ranking(t.get("actor"), t.get("film_actor"), t.get("film"), t.get("inventory"),
                                       t.get("rental"))


def _revenue_inputs(t: Tables):
    return (t.get("payment"), t.get("rental"), t.get("inventory"), t.get("film"), t.get("film_category"),
            t.get("category"))


def top_revenue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category name (names, on a tie) with the largest total payments; an unknown total ranks first."""
    return rental.top_revenue_category(*_revenue_inputs(_t(spark, tables_dir)))


def category_revenue_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category name with its total payments and dense rank (largest first, NULL last)."""
    return rental.category_revenue_ranking(*_revenue_inputs(_t(spark, tables_dir)))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of payment and category name: exact ``money_spent`` and distinct ``payments``."""
    return rental.monthly_revenue_by_category(*_revenue_inputs(_t(spark, tables_dir)))


def unstocked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with no copy in inventory, in film id order."""
    t = _t(spark, tables_dir)
    return rental.unstocked_films(t.get("film"), t.get("inventory"))


def film_rental_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: ``copies`` held and ``rentals`` of those copies (0 and 0 without copies)."""
    t = _t(spark, tables_dir)
    return rental.film_rental_counts(t.get("film"), t.get("inventory"), t.get("rental"))


def film_stock_gaps(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Films in the ``top`` dense ranks of rentals per copy; all films without a copy too."""
    t = _t(spark, tables_dir)
    return rental.film_stock_gaps(t.get("film"), t.get("inventory"), t.get("rental"), top)


def top_actors_in_category(spark: SparkSession, tables_dir: str, category_name: str = "Children",
                           top: int = 3) -> DataFrame:
    """Actors in the ``top`` dense ranks by distinct films filed under ``category_name`` (exact match)."""
    t = _t(spark, tables_dir)
    return rental.top_actors_in_category(t.get("actor"), t.get("film_actor"), t.get("film"), t.get("film_category"),
                                         t.get("category"), category_name, top)


def actor_category_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor and category name: distinct films, with the dense rank among that category's actors."""
    t = _t(spark, tables_dir)
    return rental.actor_category_appearances(t.get("actor"), t.get("film_actor"), t.get("film"),
                                             t.get("film_category"), t.get("category"))


def renter_status_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active (1) and inactive (0) renters per city name, most inactive first."""
    return rental.renter_status_by_city(_t(spark, tables_dir).get("renter"))


def city_pattern_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(city_id, city)`` whose name starts with upper-case ``A`` or contains ``-``."""
    return rental.city_pattern_filter(_t(spark, tables_dir).get("renter"))


def _hours_inputs(t: Tables):
    return (t.get("renter"), t.get("rental"), t.get("inventory"), t.get("film"), t.get("film_category"),
            t.get("category"))


def top_category_by_city_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For cities named ``A...`` or holding ``-``, the category (all ties) with the most rental hours."""
    return rental.top_category_by_city_hours(*_hours_inputs(_t(spark, tables_dir)))


def category_hours_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental hours and distinct rentals per renter city name and category name."""
    return rental.category_hours_by_city(*_hours_inputs(_t(spark, tables_dir)))


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per renter city name, with distinct payment count and dense rank (NULL last)."""
    t = _t(spark, tables_dir)
    return rental.revenue_by_city(t.get("payment"), t.get("renter"))


def renter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per renter: rentals, distinct films, first and last rental time, and exact total paid."""
    t = _t(spark, tables_dir)
    return rental.renter_activity(t.get("renter"), t.get("rental"), t.get("inventory"), t.get("payment"))


def top_renters_by_spend(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Renters in the ``top`` dense ranks of exact total payments, ties included."""
    t = _t(spark, tables_dir)
    return rental.top_renters_by_spend(t.get("renter"), t.get("payment"), top)


def store_monthly_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and calendar month of rental: rentals, distinct renters, never-returned rentals."""
    t = _t(spark, tables_dir)
    return rental.store_monthly_rentals(t.get("rental"), t.get("inventory"))


def store_staff_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and money taken per store, staff member and calendar month."""
    t = _t(spark, tables_dir)
    return movements.store_staff_monthly_revenue(t.get("payment"), t.get("rental"), t.get("inventory"))


def renter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many renters come back in the months after their first rental, by the month they started."""
    return movements.renter_retention(_t(spark, tables_dir).get("rental"))


def linked_renter_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of renter accounts that share addresses or e-mails, directly or through others."""
    return movements.linked_renter_accounts(_t(spark, tables_dir).get("renter"))


def store_demand_forecast(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 10, 7),
                          weeks: int = 12) -> DataFrame:
    """Expected rentals per store and week from ``cutoff`` (a Monday) on."""
    t = _t(spark, tables_dir)
    return movements.store_demand_forecast(t.get("rental"), t.get("inventory"), cutoff, weeks)


def room_overbooking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full every room is against its capacity, and by how many students it is overbooked."""
    t = _t(spark, tables_dir)
    return movements.room_overbooking(t.get("rooms"), t.get("students"), t.get("room_capacity"))


def room_move_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who changed rooms between two housing loads, from where to where."""
    return movements.room_move_history(_t(spark, tables_dir).get("student_listings"))


def rental_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fractional hours of each distinct rental (negative if returned early, NULL if never)."""
    return rental.rental_hours(_t(spark, tables_dir).get("rental"))


def rental_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rental table with each rental once, however often it was delivered; returns what was written."""
    return materialize(distinct_rentals(_t(spark, tables_dir).get("rental", RENTAL_COLS)), "rental_once")


def payment_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payment table with each payment once, null amounts kept; returns what was written."""
    return materialize(distinct_payments(_t(spark, tables_dir).get("payment")), "payment_once")


def rental_mart(spark: SparkSession, tables_dir: str, root: str | None = None, rental: DataFrame | None = None,
                payment: DataFrame | None = None) -> DataFrame:
    """Refresh the wide rental table at ``root`` with delivered rentals and payments; returns the whole table.

    The deliveries are the stored tables unless given; a root without a table gets one. Without
    ``root`` the table is built in a fresh work folder.
    """
    t = _t(spark, tables_dir)
    mart = RentalMart(spark, root or new_work_dir(spark, "rental_mart"))
    mart.refresh(t.get("rental") if rental is None else rental, t.get("payment") if payment is None else payment,
                 Lookups(*[t.get(x) for x in ("renter", "inventory", "film", "film_category", "category")]))
    return mart.rows()


# Data-quality checks -----------------------------------------------------------------

def reference_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id reference: child rows, those matching no parent row, and distinct such values."""
    return quality.reference_integrity_report(_t(spark, tables_dir))


def housing_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One count per (table, rule) of rows breaking the declared keys and column limits."""
    t = _t(spark, tables_dir)
    return quality.housing_table_audit(t.get("rooms"), t.get("students"))


def late_rental_arrivals(spark: SparkSession, tables_dir: str, allowed_delay_hours: float = 7 * 24) -> DataFrame:
    """Rental rows whose ``rental_date`` trails the largest earlier-arrived one by more than the delay."""
    return quality.late_rental_arrivals(_t(spark, tables_dir).get("rental"), allowed_delay_hours)


def multi_category_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films filed under at least two existing category ids, with their category names sorted."""
    t = _t(spark, tables_dir)
    return quality.multi_category_films(t.get("film"), t.get("film_category"), t.get("category"))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments naming a rental that is not in the rental table."""
    t = _t(spark, tables_dir)
    return quality.orphan_payments(t.get("payment"), t.get("rental"))


def dangling_rental_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rentals whose inventory copy is not on file."""
    t = _t(spark, tables_dir)
    return quality.dangling_rental_copies(t.get("rental"), t.get("inventory"))


def rental_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rentals returned before they were rented, with their (negative) hours."""
    return quality.rental_time_anomalies(_t(spark, tables_dir).get("rental"))


def unpaid_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct returned rentals that no payment row names (any amount, NULL included, counts as paid)."""
    t = _t(spark, tables_dir)
    return quality.unpaid_rentals(t.get("rental"), t.get("payment"))


def namesake_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact (first_name, last_name) pairs held by two or more actor ids, with the sorted ids."""
    return quality.namesake_actors(_t(spark, tables_dir).get("actor"))


def city_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact city names carried by two or more city ids, with the number of renter rows naming them."""
    return quality.city_namesakes(_t(spark, tables_dir).get("renter"))


def renter_active_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters whose active flag is NULL or anything other than 0 and 1."""
    return quality.renter_active_anomalies(_t(spark, tables_dir).get("renter"))


def renter_rental_share(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all distinct rentals."""
    return quality.renter_rental_share(_t(spark, tables_dir).get("rental"), min_share)


# Housing intake ----------------------------------------------------------------------

def _intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).get("intake_records", ["source_file", "entry_no", "kind", "payload"])


def validate_room_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted room records: ``source_file, entry_no, id, name``."""
    return intake.validate_room_records(_intake(spark, tables_dir))


def validate_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted student records: ``source_file, entry_no, id, name, birthday, sex, room``."""
    return intake.validate_student_records(_intake(spark, tables_dir))


def intake_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding a payload that is not a JSON object: ``source_file, kind, first_bad_entry``."""
    return intake.intake_unreadable_files(_intake(spark, tables_dir))


def intake_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records breaking a column limit: ``source_file, entry_no, kind, id, rule``."""
    return intake.intake_constraint_violations(_intake(spark, tables_dir))


def intake_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated among accepted records of one file: ``source_file, kind, id, copies, winning_entry``."""
    return intake.intake_duplicate_ids(_intake(spark, tables_dir))


def intake_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records a load would insert: ``source_file, entry_no, kind, id``."""
    t = _t(spark, tables_dir)
    return intake.intake_inserts(_intake(spark, tables_dir), t.get("rooms"), t.get("students"))


def intake_unknown_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student records a load would insert whose room is known nowhere: ``source_file, entry_no, id, room``."""
    t = _t(spark, tables_dir)
    return intake.intake_unknown_rooms(_intake(spark, tables_dir), t.get("rooms"), t.get("students"))


def seeded_store(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> HousingStore:
    """A housing store that starts from the stored tables of ``tables_dir`` (created once, then reused)."""
    store = HousingStore(spark, store_root or new_work_dir(spark, "housing_store"))
    store.create(tables_dir)
    return store


def intake_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the quarantine table of records failing type validation and return it as written."""
    path = path or new_work_dir(spark, "intake_quarantine")
    intake.intake_rejects(_intake(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def housing_load(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                 files_limit: int | None = None) -> DataFrame:
    """Load every intake file into a store seeded with the stored tables; return per-file outcomes."""
    store = seeded_store(spark, tables_dir, store_root)
    return intake.housing_load(store, _intake(spark, tables_dir), files_limit)


def rooms_after_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored rooms table after loading every intake file: existing rows plus inserted rooms."""
    store = seeded_store(spark, tables_dir, store_root)
    intake.load_into(store, _intake(spark, tables_dir))
    return store.rooms()


def students_after_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The stored students table after loading every intake file: existing rows plus inserted students."""
    store = seeded_store(spark, tables_dir, store_root)
    intake.load_into(store, _intake(spark, tables_dir))
    return store.students()


def create_housing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure ``rooms`` and ``students`` exist in ``tables_dir``; report their row counts."""
    return create_tables(spark, tables_dir)


# Exports and report batches --------------------------------------------------------

def export_json(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export room occupancy as JSON documents and return the rows parsed back from them."""
    result = room_occupancy(spark, tables_dir)
    path = path or new_work_dir(spark, "export_json") + "/room_occupancy.json"
    export.export_json(result, path)
    return export.read_json_documents(spark, path, result.schema)


def export_xml(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export room occupancy as XML documents and return the items read back as text."""
    result = room_occupancy(spark, tables_dir)
    path = path or new_work_dir(spark, "export_xml") + "/room_occupancy.xml"
    export.export_xml(result, path)
    return export.read_xml_documents(spark, path, result.columns)


def json_value_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment values as the JSON export writes them."""
    p = _t(spark, tables_dir).get("payment", ["payment_id", "amount", "payment_date"])
    fields = {f.name: f.dataType for f in p.schema.fields}
    return p.select("payment_id", json_value(F.col("amount"), fields["amount"]).alias("amount_json"),
                    json_value(F.col("payment_date"), fields["payment_date"]).alias("payment_date_json"))


def xml_value_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment values as the XML export writes them."""
    p = _t(spark, tables_dir).get("payment", ["payment_id", "amount", "payment_date"])
    fields = {f.name: f.dataType for f in p.schema.fields}
    return p.select("payment_id", xml_value(F.col("amount"), fields["amount"]).alias("amount_text"),
                    xml_value(F.col("payment_date"), fields["payment_date"]).alias("payment_date_text"))


# Expected-result SQL (DuckDB dialect) for the value text rules over the payment table.
JSON_VALUE_TEXT_SQL = """
SELECT payment_id, CAST(amount AS DOUBLE) AS amount_json,
       strftime(payment_date, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(payment_date) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(payment_date) % 1000000 AS VARCHAR), 6, '0') END
         AS payment_date_json
FROM payment
"""

XML_VALUE_TEXT_SQL = """
SELECT payment_id, COALESCE(CAST(amount AS VARCHAR), '') AS amount_text,
       strftime(payment_date, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(payment_date) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(payment_date) % 1000000 AS VARCHAR), 6, '0') END
         AS payment_date_text
FROM payment
"""

CREATE_HOUSING_TABLES_SQL = """
SELECT 'rooms' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM rooms
UNION ALL
SELECT 'students', CAST(COUNT(*) AS BIGINT) FROM students
"""


def housing_report_batch(spark: SparkSession, tables_dir: str, fmt: str = "json", output: str | None = None,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Export the four housing reports to ``<output>/<name>.<fmt>``; one status row per report."""
    t = _t(spark, tables_dir)
    output = output or new_work_dir(spark, "housing_reports")
    reports = batch.housing_reports(t.get("rooms"), t.get("students"), resolve_as_of(spark, as_of))
    return batch.run_reports(spark, reports, fmt, output)


def rental_report_batch(spark: SparkSession, tables_dir: str, fmt: str = "json",
                        output: str | None = None) -> DataFrame:
    """Export the seven rental reports to ``<output>/<name>.<fmt>``; one status row per report."""
    output = output or new_work_dir(spark, "rental_reports")
    return batch.run_reports(spark, batch.rental_reports(_t(spark, tables_dir)), fmt, output)


def housing_run(spark: SparkSession, tables_dir: str, fmt: str = "json", output: str | None = None,
                as_of: dt.date | str | None = None, store_root: str | None = None,
                room_files: str | None = None, student_files: str | None = None,
                named_sql: list[tuple[str, str]] | None = None, params: dict | None = None) -> DataFrame:
    """Load the intake files, then export reports over the loaded tables; one status row per report.

    The intake is the stored ``intake_records`` table, or the JSON array files at ``room_files`` and
    ``student_files`` (a file or a folder each) when either is given. Tables that ``tables_dir`` lacks
    start empty. The reports are the four housing reports, or the caller's ``named_sql``: pairs of a
    name and a SELECT over ``rooms`` and ``students``, with ``params`` bound.
    """
    work = new_work_dir(spark, "housing_run")
    output = output or f"{work}/reports"
    store = seeded_store(spark, tables_dir, store_root or f"{work}/store")
    files = [read_intake_files(spark, path, kind) for path, kind in ((room_files, "room"), (student_files, "student"))
             if path is not None]
    intake.load_into(store, reduce(DataFrame.unionByName, files) if files else _intake(spark, tables_dir))
    if named_sql is not None:
        batch.register_store(store)
        return batch.run_named_queries(spark, named_sql, fmt, output, params)
    reports = batch.housing_reports(store.rooms(), store.students(), resolve_as_of(spark, as_of))
    return batch.run_reports(spark, reports, fmt, output)


DEFAULT_SQL = """
SELECT r.id, r.name, COUNT(s.id) AS students, COUNT_IF(s.sex = :sex) AS students_of_sex
FROM rooms r LEFT JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
"""


def sql_query(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SQL,
              params: dict | None = None) -> DataFrame:
    """Run a caller's SELECT over the stored tables (registered as views) with bound parameters."""
    batch.register_tables(spark, tables_dir)
    return batch.sql_query(spark, query, params if params is not None else {"sex": "F"})


# Approximate statistics and the inactivity model ------------------------------------

def _attribution_inputs(t: Tables):
    return (t.get("rental"), t.get("inventory"), t.get("film"), t.get("film_category"), t.get("category"))


def approx_distinct_renters_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category name: estimated distinct renters among its attributed rentals."""
    return approx.approx_distinct_renters_by_category(*_attribution_inputs(_t(spark, tables_dir)))


def approx_rental_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category name: approximate median and 90th percentile of rental hours, and the exact count."""
    return approx.approx_rental_hours_quantiles(*_attribution_inputs(_t(spark, tables_dir)))


def approx_top_films(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Films holding at least ``min_share`` of all rentals of known copies, with their rental count."""
    t = _t(spark, tables_dir)
    return approx.approx_top_films(t.get("rental"), t.get("inventory"), min_share)


def approx_monthly_active_renters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month of rental: estimated distinct renters and the exact number of rentals."""
    return approx.approx_monthly_active_renters(_t(spark, tables_dir).get("rental"))


def inactive_renter_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every renter's probability of being inactive; ``split`` tells training from held-out rows."""
    t = _t(spark, tables_dir)
    return model.inactive_renter_model(t.get("renter"), t.get("rental"), t.get("inventory"), t.get("payment"))


def film_recommendations(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 10, 1), k: int = 10) -> DataFrame:
    """``k`` films for every renter that they haven't rented, learned from all rentals before ``cutoff``."""
    t = _t(spark, tables_dir)
    return recommend.film_recommendations(t.get("rental"), t.get("inventory"), cutoff, k)


def overdue_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned rentals kept longer than their film's rental duration, with the days overdue."""
    t = _t(spark, tables_dir)
    return rental.overdue_rentals(t.get("rental"), t.get("inventory"), t.get("film"))


def film_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: copies, their replacement cost, payments taken for them, and revenue over stock cost."""
    t = _t(spark, tables_dir)
    return rental.film_payback(t.get("film"), t.get("inventory"), t.get("rental"), t.get("payment"))


def table_scan(spark: SparkSession, tables_dir: str, name: str = "rental",
               columns: list[str] | None = None) -> DataFrame:
    """One stored table as it is (optionally only some columns)."""
    return _t(spark, tables_dir).get(name, columns)
