"""Type validation of raw JSON intake records, entirely as Column expressions.

Each payload is parsed once into a ``VARIANT`` (``try_parse_json``), so every field keeps
its JSON type: ``schema_of_variant`` tells a JSON integer from a string holding digits, and
``variant_get`` extracts the value without a lossy cast. The coercion rules follow the
record models of the housing intake:

* integers (``id``, ``room``): a JSON integer, a number with zero fraction, a boolean
  (true 1, false 0) or a string holding a whole number such as ``"7"`` or ``"7.0"``;
* text (``name``): a JSON string only, kept exactly (empty allowed);
* ``sex``: exactly ``"M"`` or ``"F"``;
* ``birthday``: ISO 8601 text -- a date ``YYYY-MM-DD`` or a date-time with optional
  fraction and offset, converted to UTC wall-clock time -- or a JSON number of seconds
  since 1970-01-01 UTC (milliseconds when its magnitude exceeds 2e10). Impossible
  calendar dates are rejected.

Every field that is missing or JSON ``null`` rejects the record. Unknown keys are ignored.
A rejected record carries a short reason naming the first failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
ISO_DATETIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                r"(?:[Tt ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
                r"(?:Z|z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])?)?$")
JSON_SPACE_THEN_OBJECT = r"^[ \t\r\n]*\{"
EPOCH_MILLIS_ABOVE = 2e10
LONG_MAX = 9_223_372_036_854_775_807
# Microseconds from 1970 to the first and the last moment of the years 1 to 9999.
FIRST_MICROS, LAST_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def parse_payloads(records: DataFrame) -> DataFrame:
    """Add ``doc`` (the payload as VARIANT, NULL if not valid JSON) and ``is_object``."""
    # An object that repeats a key is valid JSON; its last value counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col("payload"))
    return records.withColumn("doc", doc).withColumn(
        "is_object", doc.isNotNull() & F.regexp_like(F.col("payload"), F.lit(JSON_SPACE_THEN_OBJECT)))


FIELDS = ["id", "name", "birthday", "sex", "room"]


def _extract_fields(parsed: DataFrame) -> DataFrame:
    """Stage 1: each field as its own VARIANT (``<f>_v``) and its JSON type (``<f>_k``).

    Keeping the extraction in its own projection means every later rule reads a column
    instead of re-extracting the field, which keeps the generated code small.
    """
    cols = []
    for name in FIELDS:
        cols.append(F.expr(f"variant_get(doc, '$.{name}')").alias(f"{name}_v"))
    out = parsed.select("*", *cols)
    return out.select("*", *[F.schema_of_variant(F.col(f"{n}_v")).alias(f"{n}_k") for n in FIELDS])


def whole_number_value(v: Column, kind: Column) -> Column:
    """The bigint value of an integer-like JSON field, NULL when it is not one.

    A whole number beyond bigint becomes the largest or smallest one, which no column limit accepts.
    """
    as_double = F.try_variant_get(v, "$", "double")
    text = F.trim(F.try_variant_get(v, "$", "string"))
    most, least = F.lit(LONG_MAX), F.lit(-LONG_MAX - 1)
    of_text = F.coalesce(F.regexp_replace(text, r"\.0*$", "").try_cast("bigint"), F.when(text.startswith("-"), least).otherwise(most))
    of_double = F.coalesce(as_double.try_cast("bigint"), F.when(as_double < 0, least).otherwise(most))
    return (
        F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL") & F.regexp_like(text, F.lit(WHOLE_NUMBER_TEXT)), of_text)
        .when((kind == "DOUBLE") & (as_double == F.rint(as_double)) & (F.abs(as_double) < float("inf")), of_double)
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("long"))
        .when((kind == "STRING") & F.regexp_like(text, F.lit(WHOLE_NUMBER_TEXT)), of_text)
    )


def text_value(v: Column, kind: Column) -> Column:
    """The text of a JSON string field, NULL for any other JSON type."""
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))


def _iso_timestamp(text: Column) -> Column:
    """UTC wall-clock time of strict ISO 8601 text; NULL for other text or impossible dates."""
    split = r"^(.*?)(Z|z|[+-][0-9]{2}:?[0-9]{2})?$"
    local = F.regexp_extract(text, split, 1)
    offset = F.regexp_extract(text, split, 2)
    micros = F.regexp_replace(F.regexp_replace(local, ",", "."), r"(\.[0-9]{6})[0-9]+$", "$1")
    parsed = F.upper(micros).try_cast("timestamp_ntz")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, "[^0-9]", "")
    offset_minutes = F.when(offset.isin("", "Z", "z"), F.lit(0)).otherwise(
        sign * (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")))
    return F.when(F.regexp_like(text, F.lit(ISO_DATETIME)), F.timestamp_add("MINUTE", -offset_minutes, parsed))


def _epoch_timestamp(v: Column) -> Column:
    number = F.coalesce(F.try_variant_get(v, "$", "decimal(38,9)"),
                        F.try_variant_get(v, "$", "double").cast("decimal(38,9)"))
    micros = F.when(F.abs(number) > F.lit(EPOCH_MILLIS_ABOVE), number * 1000).otherwise(number * 1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    in_calendar = micros.between(FIRST_MICROS, LAST_MICROS)
    return F.when(in_calendar, F.timestamp_add("MICROSECOND", F.round(micros, 0).try_cast("bigint"), epoch))


def birthday_value(v: Column, kind: Column) -> Column:
    """UTC wall-clock birthday from ISO text or an epoch number, NULL when neither."""
    is_number = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return (
        F.when(kind == "STRING", _iso_timestamp(F.try_variant_get(v, "$", "string")))
        .when(is_number, _epoch_timestamp(v))
    )


def _problem(v: Column, kind: Column, value: Column, wrong: str, extra: Column | None = None) -> Column:
    out = F.when(v.isNull(), F.lit("missing")).when(kind == "VOID", F.lit("null")).when(value.isNull(), F.lit(wrong))
    return out if extra is None else out.when(extra, F.lit("not M or F"))


def _reason(checks: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(p.isNotNull(), F.concat(F.lit(f"{name}: "), p)) for name, p in checks])


def typed_intake(parsed: DataFrame) -> DataFrame:
    """All intake rows with ``is_object``, typed ``id, name, birthday, sex, room`` and ``reason``.

    ``reason`` is NULL for accepted object records; rows that are not JSON objects carry no
    typed values and no reason. Room records only type ``id`` and ``name``.
    """
    fields = _extract_fields(parsed)
    c = F.col
    valued = fields.select(
        "source_file", "entry_no", "kind", "payload", "is_object", *[f"{n}_v" for n in FIELDS],
        *[f"{n}_k" for n in FIELDS],
        whole_number_value(c("id_v"), c("id_k")).alias("id"),
        text_value(c("name_v"), c("name_k")).alias("name"),
        birthday_value(c("birthday_v"), c("birthday_k")).alias("birthday"),
        text_value(c("sex_v"), c("sex_k")).alias("sex_text"),
        whole_number_value(c("room_v"), c("room_k")).alias("room"),
    )
    problems = {
        "id": _problem(c("id_v"), c("id_k"), c("id"), "not a whole number"),
        "name": _problem(c("name_v"), c("name_k"), c("name"), "not a string"),
        "birthday": _problem(c("birthday_v"), c("birthday_k"), c("birthday"), "not an ISO date-time or epoch number"),
        "sex": _problem(c("sex_v"), c("sex_k"), c("sex_text"), "not a string", ~c("sex_text").isin("M", "F")),
        "room": _problem(c("room_v"), c("room_k"), c("room"), "not a whole number"),
    }
    is_student = c("kind") == "student"
    obj = c("is_object")
    room_reason = _reason([(n, problems[n]) for n in ("id", "name")])
    student_reason = _reason([(n, problems[n]) for n in FIELDS])
    return valued.select(
        "source_file", "entry_no", "kind", "payload", "is_object",
        F.when(obj, c("id")).alias("id"),
        F.when(obj, c("name")).alias("name"),
        F.when(obj & is_student, c("birthday")).alias("birthday"),
        F.when(obj & is_student & c("sex_text").isin("M", "F"), c("sex_text")).alias("sex"),
        F.when(obj & is_student, c("room")).alias("room"),
        F.when(obj, F.when(is_student, student_reason).otherwise(room_reason)).alias("reason"),
    )


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Files holding any payload that is not a JSON object, with the first such entry."""
    return (
        parsed.where(~F.col("is_object"))
        .groupBy("source_file")
        .agg(F.min("kind").alias("kind"), F.min("entry_no").alias("first_bad_entry"))
    )
