"""Read raw JSON intake files into one row per array element.

Each intake file is one JSON array of flat objects, of any length. Spark cuts a file into blocks at the
ends of objects, without knowing where in the array a block begins: a brace may stand in a string. So
the file is read twice:

1. Every block reports how it changes the reading state (inside a string or not, and the depth of
   nesting), for both cases at its start. Going through the reports of a file in order gives every
   block its true start; there is one report for each block, whatever the elements.
2. Every block then cuts out its elements. Those that reach over a border are joined from their parts.

No task reads more than a block, and no file is ever one string. The result has the shape of the
``intake_records`` table -- ``source_file, entry_no, kind, payload`` -- so the same validation and load
plan serve files on disk and staged records. A payload is the element's text exactly as it stands in the
file. A file that isn't one closed array becomes a single row without a payload, which the validation
flags as unreadable, failing that file's load and nothing else. An empty array has no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomreel.session import materialize

_SPACE = " \t\r\n"
#: A string from its opening quote on, or the rest of one; the group is empty if the text ends first.
_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*("|\Z)', re.DOTALL)
_STRING_OR_MARK = re.compile(_STRING.pattern + r"|[\[\]{},]", re.DOTALL)

_REPORT = "file string, start long, size long, bytes long, in_string array<boolean>, deeper array<long>"
_STATE = "file string, start long, in_string boolean, depth long, final boolean, closed boolean"
_PIECE = "file string, start long, part long, text string, border boolean"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, str]]:
    """Per block and batch: all columns but the text, and the joined text. The brace that Spark cut
    the rows at is put back between them, but not after the last row of a block."""
    before = None
    for batch in batches:
        for key, rows in groupby(zip(*[column.to_pylist() for column in batch.columns]), key=lambda row: row[:-1]):
            yield key, ("}" if key == before else "") + "}".join([row[-1] for row in rows])
            before = key


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block changes the reading state, if it begins outside a string and if inside."""
    def after(text: str, quoted: bool, depth: int) -> tuple[bool, int]:
        ends = [True]

        def drop(found: re.Match) -> str:
            ends[0] = bool(found[1])
            return ""

        rest = _STRING.sub(drop, '"' + text if quoted else text)
        return not ends[0], depth + rest.count("[") + rest.count("{") - rest.count("]") - rest.count("}")

    for key, texts in groupby(_texts(batches), key=lambda x: x[0]):
        states, size = [(False, 0), (True, 0)], 0
        for _, text in texts:
            states = [after(text, *state) for state in states]
            size += len(text.encode("utf-8", "replace"))
        yield pa.RecordBatch.from_pylist([{
            "file": key[0], "start": key[1], "size": key[2], "bytes": size + 1,
            "in_string": [state[0] for state in states], "deeper": [state[1] for state in states]}])


def _true_starts(reports: pd.DataFrame) -> pd.DataFrame:
    """The state at the start of every block of one file, and whether the file is a closed text."""
    reports, quoted, depth, starts = reports.sort_values("start"), False, 0, []
    for i, (in_string, deeper) in enumerate(zip(reports["in_string"], reports["deeper"])):
        if i and not quoted:
            depth -= 1  # the brace between two blocks
        starts.append((quoted, depth))
        quoted, depth = bool(in_string[int(quoted)]), depth + int(deeper[int(quoted)])
    # A brace that ends the file was cut off without a row after it; no array ends so.
    closed = not quoted and depth == 0 and reports["bytes"].sum() > reports["size"].iloc[0]
    return pd.DataFrame({"file": reports["file"], "start": reports["start"], "in_string": [x[0] for x in starts],
                         "depth": [x[1] for x in starts], "final": [*[False] * (len(starts) - 1), True], "closed": closed})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of each block. Part 0 goes on from the block before; part -1 says that something
    stands outside the array."""
    for (file, start, quoted, depth, final), texts in groupby(_texts(batches), key=lambda x: x[0]):
        part, held, pieces = 0, [], []

        def piece(border: bool) -> dict:
            return {"file": file, "start": start, "part": part, "text": "".join(held), "border": border}

        def stray(text: str) -> None:
            if text.strip(_SPACE):
                pieces.append({"file": file, "start": start, "part": -1, "text": None, "border": True})

        for text in (text for group in (texts, [] if final else [(None, "}")]) for _, text in group):
            at, text = 0, '"' + text if quoted else text
            skip, quoted = int(quoted), False
            for found in _STRING_OR_MARK.finditer(text):
                mark = text[found.start()]
                if mark == '"':
                    quoted = not found[1]
                    continue
                if mark in "[{":
                    depth += 1
                    if depth == 1:
                        stray(text[at:found.start()] + ("{" if mark == "{" else ""))
                        at = found.end()
                elif mark in "]}":
                    depth -= 1
                if depth == 0 or depth == 1 and mark == ",":
                    held.append(text[max(at, skip):found.start()])
                    at = found.end()
                    if mark == "," and depth == 0:
                        stray("".join(held) + ",")
                    else:
                        pieces.append(piece(part == 0 or depth == 0))
                        part += depth
                    held = []
            if depth > 0:
                held.append(text[max(at, skip):])
            else:
                stray(text[at:])
            if pieces:
                yield pa.RecordBatch.from_pylist(pieces, _ARROW_PIECE)
                pieces = []
        if depth > 0:
            yield pa.RecordBatch.from_pylist([piece(True)], _ARROW_PIECE)


_ARROW_PIECE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("border", pa.bool_())])


def read_arrays(spark: SparkSession, path: str) -> DataFrame:
    """``source_file``, ``entry_no`` and ``payload`` of every element in the JSON file ``path``, or all files below it."""
    source = F.col("_metadata.file_path").alias("file")
    blocks = spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(path).select(
        source, F.col("_metadata.file_block_start").alias("start"), F.col("_metadata.file_size").alias("size"), "value")
    reports = blocks.mapInArrow(_report, _REPORT)
    states = materialize(reports.groupBy("file").applyInPandas(_true_starts, _STATE), "array_blocks")
    # One row for each block, of many megabytes each.
    started = blocks.join(F.broadcast(states.drop("closed")), ["file", "start"]).select("file", "start", "in_string", "depth", "final", "value")
    pieces = materialize(started.mapInArrow(_cut, _PIECE), "array_pieces")

    # Empty files have no blocks; the names come from the listing that the driver holds to plan any scan.
    listed = spark.createDataFrame([(name.replace(":///", ":/", 1),) for name in blocks.inputFiles()], "file string")
    empty = listed.join(states.select("file"), "file", "left_anti")
    broken = states.where(~F.col("closed")).select("file").unionByName(pieces.where(F.col("part") < 0).select("file")).unionByName(
        empty).distinct()
    commas = pieces.groupBy("file", "start").agg(F.max("part").alias("commas"))
    order = Window.partitionBy("file").orderBy("start")
    offsets = commas.select("file", "start", F.sum("commas").over(Window.partitionBy("file")).alias("all"),
                            (F.sum("commas").over(order) - F.col("commas")).alias("before"))
    placed = pieces.join(F.broadcast(offsets), ["file", "start"]).join(F.broadcast(broken), "file", "left_anti").select(
        "file", "start", (F.col("before") + F.col("part")).alias("entry_no"), "text", "border", "all")
    joined = placed.where("border").groupBy("file", "entry_no", "all").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("start", "text")))["text"], "").alias("text"))
    elements = placed.where(~F.col("border")).select("file", "entry_no", "all", "text").unionByName(joined).select(
        F.col("file").alias("source_file"), "entry_no", F.btrim("text", F.lit(_SPACE)).alias("payload"), "all")
    elements = elements.where((F.col("all") > 0) | (F.col("payload") != "")).drop("all")
    return elements.unionByName(broken.select(F.col("file").alias("source_file"), F.lit(0).cast("long").alias("entry_no"),
                                              F.lit(None).cast("string").alias("payload")))


def read_intake_files(spark: SparkSession, path: str, kind: str, relative_to: str | None = None) -> DataFrame:
    """Read the JSON file ``path``, or every one below it, as intake records of ``kind`` (``room`` or ``student``)."""
    name = F.col("source_file")
    if relative_to:
        name = F.substring_index(name, relative_to.rstrip("/") + "/", -1)
    return read_arrays(spark, path).select(name.alias("source_file"), "entry_no", F.lit(kind).alias("kind"), "payload")
