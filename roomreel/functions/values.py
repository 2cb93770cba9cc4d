"""How exported values are written, as Column expressions chosen from each column's type.

JSON export: timestamps become ISO 8601 text (``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only
when the microseconds are not zero), dates ``YYYY-MM-DD``, decimals JSON numbers (doubles),
integers, doubles, booleans and strings stay themselves, anything else becomes its text.

XML export: every value is text and NULL is empty. Timestamps use a space instead of ``T``,
decimals keep their stored digits, doubles are written the way Python prints a float
(``10000000.0``, ``1e-05``), booleans as ``True``/``False``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)
_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def timestamp_text(col: Column, separator: str) -> Column:
    """``YYYY-MM-DD<sep>HH:MM:SS`` with ``.ffffff`` appended only for non-zero microseconds."""
    base = F.date_format(col, f"yyyy-MM-dd'{separator}'HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.concat(base, F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), micros))))


def python_float_text(col: Column) -> Column:
    """A double as Python's ``repr`` writes it: the shortest digits that read back as the same
    double, plain between 1e-4 and 1e16 and ``d.ddde±XX`` outside."""
    precisions = F.sequence(F.lit(0), F.lit(16))
    candidates = F.transform(precisions, lambda k: F.call_function(
        "format_string", F.concat(F.lit("%."), k.cast("string"), F.lit("e")), col))
    shortest = F.filter(candidates, lambda text: text.cast("double") == col)[0]
    sign = F.when(shortest.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(shortest, r"^-?([0-9.]+)e", 1), r"\.", "")
    digits = F.regexp_replace(digits, r"(?<=.)0+$", "")
    exponent = F.regexp_extract(shortest, r"e([-+][0-9]+)$", 1).cast("int")
    int_len = exponent + 1
    whole = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
    frac_part = whole.substr(int_len + 1, F.lit(1000))
    plain_big = F.concat(sign, whole.substr(F.lit(1), int_len), F.lit("."),
                         F.when(frac_part == "", F.lit("0")).otherwise(frac_part))
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sci_mantissa = F.when(F.length(digits) == 1, digits).otherwise(
        F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), F.lit(1000))))
    sci = F.concat(sign, sci_mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exponent).cast("string"))
    converted = (
        F.when(F.isnan(col), F.lit("nan"))
        .when(col == float("inf"), F.lit("inf"))
        .when(col == float("-inf"), F.lit("-inf"))
        .when((exponent >= 0) & (exponent < 16), plain_big)
        .when((exponent < 0) & (exponent >= -4), plain_small)
        .otherwise(sci)
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(converted)


def json_value(col: Column, dtype: T.DataType) -> Column:
    """The value the JSON export writes for ``col`` of type ``dtype``."""
    if isinstance(dtype, _TIME_TYPES):
        return timestamp_text(col, "T")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.DecimalType):
        return col.cast("double")
    if isinstance(dtype, _NUMBER_TYPES + (T.BooleanType, T.StringType, T.ArrayType, T.StructType, T.MapType)):
        return col
    return col.cast("string")


def xml_value(col: Column, dtype: T.DataType) -> Column:
    """The text the XML export writes for ``col`` of type ``dtype``; NULL becomes empty."""
    if isinstance(dtype, _TIME_TYPES):
        text = timestamp_text(col, " ")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = python_float_text(col.cast("double"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        quoted = F.transform(col, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
        text = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    elif isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ", "), F.lit("]"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))
