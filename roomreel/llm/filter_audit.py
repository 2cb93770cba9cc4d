"""How filters on documents act together: what each removes in every order they could run in.

Every filter keeps a posting list for each part of the corpus: the sorted positions of the documents
that fail it. Documents are dealt out in ranges of their id, and each range is one task's work. There
the lists are merged, galloping over stretches of one that the other doesn't touch: for every set of
earlier filters and every next filter, what the next one still removes is its list less their union.
Only the sizes leave the task. Summed over the ranges they answer for any order of the filters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns
from roomreel.session import materialize

#: Documents whose lists are merged at a time, and list entries that one leap of a merge places.
RANGE, LEAP = 1_000_000, 256
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = re.compile(rb"[#$%&*|]")


def text_failures(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a UTF-8 text is short, repetitive, shouting, or holds symbols of markup."""
    words = text.split()  # at the six ASCII white space characters
    characters = len(text.decode("utf-8", "replace"))
    return (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * (len(text) - len(text.translate(None, _CAPITALS))) > 5 * characters, _SYMBOLS.search(text) is not None)


def document_failures(docs: DataFrame, id_column: str = "doc_id", part: str = "source", text: str = "text") -> DataFrame:
    """``doc_id``, ``part`` and, for the filters A to E, whether each document fails it.

    A: under 50 words. B: under 65% of the words are distinct. C: over 5% of the characters are A to Z.
    D: one of ``#$%&*|`` occurs. E: a document with a smaller id has the same text. A null text is
    empty and a null part is the empty string. A row without id never fails E.
    """
    added = T.StructType([*[T.StructField(x, T.BooleanType()) for x in "ABCD"], T.StructField("digest", T.BinaryType())])

    def compute(texts: pa.Array) -> list:
        data = [(x.as_py() or "").encode("utf-8", "replace") for x in texts]
        return [*map(list, zip(*map(text_failures, data))), [blake2b(x, digest_size=16).digest() for x in data]]

    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), F.coalesce(docs[f"`{part}`"].cast("string"), F.lit("")).alias("part"),
                       docs[f"`{text}`"].alias("text"))
    found = materialize(add_columns(rows, "text", added, compute, keep_source=False), "document_failures")
    # One row for each text, met by id: a text with any number of copies gathers nowhere.
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    joined = found.join(first, ["doc_id", "digest"], "left")
    return joined.select("doc_id", "part", *"ABCD", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"))


def _places(ids: np.ndarray, into: np.ndarray) -> np.ndarray:
    """Where sorted ``ids`` belong in the sorted ``into``. Each leap starts where the last one ended
    and doubles until it is past its ids, so long stretches without any are skipped."""
    places, at = np.empty(len(ids), np.int64), 0
    for start in range(0, len(ids), LEAP):
        some, reach = ids[start:start + LEAP], LEAP
        while at + reach < len(into) and into[at + reach] < some[-1]:
            reach *= 2
        places[start:start + LEAP] = at + np.searchsorted(into[at:at + reach + 1], some)
        at = int(places[min(start + LEAP, len(ids)) - 1])
    return places


def without_ids(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that are not among the sorted ``others``."""
    if not len(ids) or not len(others):
        return ids
    if len(others) < len(ids):  # the shorter list leaps through the longer one
        places = _places(others, ids)
        inside = places < len(ids)
        places, others = places[inside], others[inside]
        return np.delete(ids, places[ids[places] == others])
    places = _places(ids, others)
    return ids[(places == len(others)) | (others[np.minimum(places, len(others) - 1)] != ids)]


def _merge_sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, int, list[int]]]:
    """For every set of filters (as bits) and every filter not in it: what that one adds to their
    union, as the size and the number of entries in each of the ``marked`` lists."""
    unions = {0: np.zeros(0, np.int64)}
    for size in range(len(lists)):
        for chosen in combinations(range(len(lists)), size):
            before = sum(1 << i for i in chosen)
            for i in sorted(set(range(len(lists))) - set(chosen)):
                new = without_ids(lists[i], unions[before])
                yield before, i, [len(new), *[len(new) - len(without_ids(new, x)) for x in marked]]
                if before | 1 << i not in unions:
                    unions[before | 1 << i] = np.insert(unions[before], _places(new, unions[before]), new)


def audit(failures: DataFrame, filters: list[str], marks: list[str], id_column: str = "doc_id", part: str = "part") -> DataFrame:
    """One row for each part, order of the filters and step in that order.

    ``filters`` names boolean columns that are true where a document fails, ``marks`` others whose true
    rows are counted among the removed; null is false. Columns: the part, ``filter_order`` (the names
    joined), ``step`` (from 1), ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the
    filter but were removed before), ``unique_fails`` (fail this filter only), ``<mark>_lost``, and
    ``shapley``, the filter's removals summed over all orders. Rows count one by one, also if they
    share an id. The number of orders is the factorial of the number of filters.
    """
    names = ["part", "before", "filter", "removed", *[f"{mark}_lost" for mark in marks]]
    columns = [F.coalesce(failures[f"`{c}`"], F.lit(False)) for c in [*filters, *marks]]
    rows = failures.select(failures[f"`{id_column}`"].alias("_id"), failures[f"`{part}`"].alias("_part"),
                           *[c.alias(f"_{i}") for i, c in enumerate(columns)])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length = [], 0

        def merged() -> pa.RecordBatch:
            table, found = pa.Table.from_batches(held), []
            codes = table.column(0).combine_chunks().dictionary_encode()
            if isinstance(codes, pa.ChunkedArray):
                codes = codes.combine_chunks()
            order = np.argsort(codes.indices.to_numpy(), kind="stable")
            ends = np.cumsum(np.bincount(codes.indices.to_numpy(), minlength=len(codes.dictionary)))
            flags = [x.to_numpy() for x in table.columns[1:]]
            for name, start, end in zip(codes.dictionary.to_pylist(), [0, *ends.tolist()], ends.tolist()):
                own = order[start:end]  # positions in the range, which follow the ids
                lists = [own[flag[own]] for flag in flags]
                found.append([name, 0, -1, len(own), *[0] * len(marks)])
                found += [[name, before, i, *n] for before, i, n in _merge_sizes(lists[:len(filters)], lists[len(filters):])]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i else pa.string()) for i, x in enumerate(zip(*found))], names=names)

        for batch in batches:
            held.append(batch)
            length += batch.num_rows
            if length >= RANGE:
                yield merged()
                held, length = [], 0
        if length:
            yield merged()

    ranges = rows.repartitionByRange("_id").sortWithinPartitions("_id").drop("_id")
    schema = ", ".join(f"`{name}` {'string' if name == 'part' else 'long'}" for name in names)
    sums = ranges.mapInArrow(sizes, schema).groupBy(*names[:3]).agg(*[F.sum(f"`{x}`").alias(x) for x in names[3:]])
    sums = materialize(sums, "filter_sizes")  # a few rows for each part

    steps = [("".join(filters[i] for i in order), step + 1, i, sum(1 << x for x in order[:step]), (1 << len(filters)) - 1 - (1 << i))
             for order in permutations(range(len(filters))) for step, i in enumerate(order)]
    steps = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long, others long")
    parts = sums.filter("filter = -1").select("part", F.col("removed").alias("documents"))
    failing = sums.filter("before = 0").select("part", "filter", F.col("removed").alias("failing"))
    alone = sums.select("part", "filter", F.col("before").alias("others"), F.col("removed").alias("unique_fails"))
    found = reduce(lambda x, y: x.join(*y), [(parts, "part"), (failing, ["part", "filter"]), (alone, ["part", "filter", "others"])],
                   sums.join(F.broadcast(steps), ["filter", "before"]))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return found.select(
        F.col("part").alias(part), "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *[f"`{x}`" for x in names[4:]],
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
