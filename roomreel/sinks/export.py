"""Export a result as JSON array documents or as XML documents, written by the executors.

The result is never collected: each partition renders its rows and writes one complete
document (a JSON array, or an XML ``results`` element with a declaration), so every row is
in exactly one document and the write scales with the cluster. Rows are rendered to text
with Column expressions; only the framing of a partition's rows into one document (commas,
brackets, the root element) runs as a small Arrow-batched Python step. A partition with no
rows writes an empty document, so no part file is ever half a document.

JSON objects keep the result's column order, write NULL as ``null``, leave non-ASCII text
unescaped and use two-space indentation. XML items hold one element per column, named as the
column, with the text escaped for ``<``, ``&`` and ``>``; NULL is an empty element.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roomreel.functions.values import json_value, xml_value

XML_DECLARATION = "<?xml version='1.0' encoding='utf-8'?>"
SUPPORTED_FORMATS = ("json", "xml")


class UnsupportedFormat(ValueError):
    """Raised for an export format other than JSON or XML."""


def _json_object(df: DataFrame) -> Column:
    if not df.schema.fields:
        return F.lit("  {}")
    members = []
    for field in df.schema.fields:
        value = json_value(F.col(f"`{field.name}`"), field.dataType)
        wrapped = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false"})
        text = F.regexp_replace(F.substr(wrapped, F.lit(6)), r"\}$", "")
        members.append(F.concat(F.lit("    " + json.dumps(field.name, ensure_ascii=False) + ": "), text))
    return F.concat(F.lit("  {\n"), F.concat_ws(",\n", *members), F.lit("\n  }"))


def _xml_escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "&", "&amp;"), "<", "&lt;"), ">", "&gt;")


def _xml_item(df: DataFrame) -> Column:
    parts = []
    for field in df.schema.fields:
        text = _xml_escape(xml_value(F.col(f"`{field.name}`"), field.dataType))
        tag = field.name
        parts.append(F.when(text == "", F.lit(f"    <{tag} />")).otherwise(
            F.concat(F.lit(f"    <{tag}>"), text, F.lit(f"</{tag}>"))))
    body = F.concat_ws("\n", *parts) if parts else F.lit("")
    return F.concat(F.lit("  <item>\n"), body, F.lit("\n  </item>")) if parts else F.lit("  <item />")


def _framer(head: str, separator: str, tail: str, empty: str):
    """Per-partition framing: ``head + row1 + sep + row2 ... + tail``; ``empty`` for no rows."""

    def frame(batches):
        pending = None
        for pdf in batches:
            texts = pdf["doc"]
            if texts.empty:
                continue
            if pending is None:
                texts = texts.copy()
                texts.iloc[0] = head + texts.iloc[0]
            else:
                texts = pd.concat([pd.Series([pending]), texts], ignore_index=True)
            out = texts.iloc[:-1] + separator
            pending = texts.iloc[-1]
            if len(out):
                yield pd.DataFrame({"value": out.values})
        yield pd.DataFrame({"value": [empty if pending is None else pending + tail]})

    return frame


def _write_documents(rendered: DataFrame, path: str, head: str, separator: str, tail: str, empty: str) -> None:
    framed = rendered.select(F.col("doc")).mapInPandas(_framer(head, separator, tail, empty), "value string")
    framed.write.mode("overwrite").text(path)


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def export_json(df: DataFrame, path: str) -> int:
    """Write ``df`` under ``path`` as JSON array documents; return the number of rows written."""
    counted, obs = _observed(df)
    _write_documents(counted.select(_json_object(df).alias("doc")), path, "[\n", ",", "\n]", "[]")
    return int(obs.get["rows"])


def export_xml(df: DataFrame, path: str) -> int:
    """Write ``df`` under ``path`` as XML documents; return the number of rows written."""
    counted, obs = _observed(df)
    _write_documents(counted.select(_xml_item(df).alias("doc")), path, XML_DECLARATION + "\n<results>\n", "",
                     "\n</results>", XML_DECLARATION + "\n<results />")
    return int(obs.get["rows"])


def _make_parent(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    parent = target.getParent()
    if parent is not None:
        parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(parent)


def export(df: DataFrame, fmt: str, path: str) -> int:
    """Export as ``json`` or ``xml`` (any case); create parent folders; reject other formats."""
    _make_parent(df.sparkSession, path)
    kind = fmt.lower()
    if kind == "json":
        return export_json(df, path)
    if kind == "xml":
        return export_xml(df, path)
    raise UnsupportedFormat(f"Unsupported format: {fmt}")


def export_each(df: DataFrame, requests: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """Export ``df`` once per ``(format, path)`` request; ``written`` or ``unsupported`` for each."""
    statuses = []
    for fmt, path in requests:
        try:
            export(df, fmt, path)
            statuses.append((fmt, path, "written"))
        except UnsupportedFormat:
            statuses.append((fmt, path, "unsupported"))
    return statuses


def read_json_documents(spark, path: str, schema) -> DataFrame:
    """Rows of every JSON array document under ``path`` (one row per object)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_xml_documents(spark, path: str, columns: list[str]) -> DataFrame:
    """Items of every XML document under ``path``, each column's element text as a string."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema).option("rowTag", "item").option("ignoreSurroundingSpaces", "false")
        .option("nullValue", "\u0000").xml(path)
        .select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])
    )
