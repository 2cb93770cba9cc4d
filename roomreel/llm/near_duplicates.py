"""Near duplicates by an inverted join on MinHash coordinates, confirmed on whole shingle sets.

1. Every text becomes its set of distinct five-word shingles. Texts with equal sets are one class
   and take part once.
2. A signature has 64 coordinates, each made of three MinHash values. Two sets with a Jaccard
   similarity of 0.75 agree in about 27 of them, and practically always in `MATCHES` or more. Every
   class is posted under its (coordinate, value) pairs. Its most frequent ones can be skipped: of
   `MATCHES` common pairs at least one is left (prefix filter).
3. The classes posted under one pair don't meet each other all at once. Each list has a centre, the
   member whose pairs are the most common ones, and members are gathered by centre. Two similar
   classes share a list and so a centre. Within such a gathering links are confirmed exactly: first
   with the centre, then, for members that the centre doesn't link, with all others.
4. The links form components by repeated contraction of edges.

A gathering larger than `CHUNK` is dealt out in chunks, so no task grows with a group of copies. What
a gathering returns is one edge for each member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns
from roomreel.operators.components import connected_components
from roomreel.session import materialize

SHINGLE = 5
#: Similarity that links two texts: 100 * common shingles >= PERCENT * all shingles.
PERCENT = 75
COORDINATES, VALUES = 64, 3
#: Coordinates in which linked texts agree: fewer happen once in 500,000 pairs at exactly 0.75.
MATCHES = 10
#: Members of a gathering compared in one task.
CHUNK = 2_000

_RANDOM = np.random.default_rng(20_240_607)
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS = _RANDOM.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)

PROFILE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("print_a", T.LongType()),
                        T.StructField("print_b", T.LongType()), T.StructField("pairs", T.ArrayType(T.LongType()))])
LINKED = T.StructType([T.StructField("node", T.LongType()), T.StructField("root", T.LongType()),
                       T.StructField("centre", T.LongType()), T.StructField("apart", T.BooleanType())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one none."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - SHINGLE + 1) if words else 0
    joined = np.zeros(count, np.uint64)
    for i, weight in enumerate(_WEIGHTS[:len(words)]):
        joined += hashes[i:i + count] * weight
    return np.unique(_mixed(joined))


def signature(found: np.ndarray) -> np.ndarray:
    """One number for each coordinate and its value."""
    least = np.full(COORDINATES * VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        np.minimum(least, (found[start:start + 4096, None] * _FACTORS).min(axis=0), out=least)
    joined = np.arange(COORDINATES, dtype=np.uint64)
    for values in least.reshape(VALUES, COORDINATES):
        joined = _mixed(joined + values)
    return joined.view(np.int64)


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the set size, two numbers that identify the set, and the posting pairs."""
    def compute(texts: pa.Array) -> list:
        made: list[list] = [[], [], [], []]
        for text in texts:
            found = shingles(text.as_py())
            made[0].append(len(found))
            made[1].append(int(found.sum(dtype=np.uint64).view(np.int64)))
            made[2].append(int(_mixed(found).sum(dtype=np.uint64).view(np.int64)))
            made[3].append(signature(found) if len(found) else None)
        return made

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return add_columns(rows, "text", PROFILE, compute, keep_source=False)


def gatherings(classes: DataFrame) -> DataFrame:
    """``centre`` and ``node`` for every class that shares a posting pair with another one."""
    posted = classes.select("doc_id", F.explode("pairs").alias("pair"))
    shared = posted.groupBy("pair").count().filter("count > 1")
    lists = posted.join(shared, "pair").groupBy("doc_id").agg(
        F.sum("count").alias("common"), F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
    # Pairs that no other class has come first in the order of frequency.
    alone = F.lit(COORDINATES) - F.size("pairs")
    kept = F.greatest(F.lit(COORDINATES - MATCHES + 1) - alone, F.lit(0))
    lists = materialize(lists.select("doc_id", "common", F.explode(F.slice("pairs", F.lit(1), kept)).alias("x")).select(
        "doc_id", "common", "x.pair"), "posting_lists")
    centres = lists.groupBy("pair").agg(F.max(F.struct("common", -F.col("doc_id"))).alias("best")).select(
        "pair", (-F.col("best.col2")).alias("centre"))
    met = lists.join(centres, "pair").filter("centre <> doc_id").select("centre", F.col("doc_id").alias("node")).distinct()
    return met


class _Gathering:
    """Texts that may be similar, compared exactly."""

    def __init__(self, nodes: list[int], texts: list[bytes]):
        sets = [shingles(text) for text in texts]
        self.nodes, self.sizes = nodes, np.array([len(x) for x in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(len(values), np.int64)
        self.roots = list(range(len(nodes)))

    def root(self, i: int) -> int:
        while self.roots[i] != i:
            self.roots[i] = i = self.roots[self.roots[i]]
        return i

    def link(self, i: int) -> None:
        """Join ``i`` with all members that it is similar to."""
        own = self.codes[self.starts[i]:self.starts[i] + self.sizes[i]]
        self.mark[own] = 1
        common = np.add.reduceat(self.mark[self.codes], self.starts)
        self.mark[own] = 0
        for j in np.flatnonzero(100 * common >= PERCENT * (self.sizes + self.sizes[i] - common)).tolist():
            a, b = self.root(i), self.root(j)
            self.roots[max(a, b)] = min(a, b)


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirm links in rows (group, centre, node, asks, text) that are sorted by group.

    With ``asks`` the marked members are compared with all; without any mark the centre is, and then
    those that are not linked to it.
    """
    def linked(centre: int, members: dict[int, tuple[bool, bytes]]) -> list[tuple]:
        nodes = list(members)
        group = _Gathering(nodes, [text for _, text in members.values()])
        asking = [i for i, (asks, _) in enumerate(members.values()) if asks]
        if not asking:
            middle = nodes.index(centre)
            group.link(middle)
            asking = [i for i in range(len(nodes)) if group.root(i) != group.root(middle)]
        for i in asking:
            group.link(i)
        home = group.root(nodes.index(centre)) if centre in members else -1
        return [(nodes[i], nodes[group.root(i)], centre, group.root(i) != home) for i in range(len(nodes))]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))], names=LINKED.names)

    last, centre, members, found = None, None, {}, []
    for batch in batches:
        for group, middle, node, asks, text in zip(*[column.to_pylist() for column in batch.columns]):
            if group != last:
                if members:
                    found += linked(centre, members)
                last, centre, members = group, middle, {}
            members[node] = asks or members.get(node, (False,))[0], text
            if len(found) > 10_000:
                yield rows(found)
                found = []
    if members:
        found += linked(centre, members)
    if found:
        yield rows(found)


def links(docs: DataFrame, met: DataFrame) -> DataFrame:
    """Edges (node, root) that connect exactly the classes which exact links connect."""
    sizes = met.groupBy("centre").agg(F.ceil((F.count("*") + 1) / CHUNK).cast("int").alias("chunks"))
    members = met.join(sizes, "centre").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    middles = sizes.select("centre", F.col("centre").alias("node"), "chunks",
                           F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    members = materialize(members.select("centre", "node", "chunks", "chunk").unionByName(middles), "gatherings")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))

    def confirmed(rows: DataFrame, *group: str) -> DataFrame:
        # Members grow with the documents, so they are merged with the texts and never broadcast.
        told = texts.join(rows.hint("merge"), "node").select(F.xxhash64(*group).alias("group"), "centre", "node", "asks", "text")
        return told.repartition("group").sortWithinPartitions("group").mapInArrow(_link_sorted, LINKED)

    first = materialize(confirmed(members.withColumn("asks", F.lit(False)), "centre", "chunk"), "links")
    edges = first.select("node", "root")
    large = members.filter("chunks > 1")
    # Members of a divided gathering that its centre doesn't link still have to meet the other chunks.
    asking = first.filter("apart").join(large.select("centre", "node", "chunks").distinct(), ["centre", "node"])
    asking = materialize(asking.select("centre", "node", "chunks"), "asking")
    blocks = asking.groupBy("centre").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("blocks"))
    if not blocks.isEmpty():
        probes = asking.join(blocks, "centre").select(
            "centre", "node", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
            F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), F.lit(True).alias("asks"))
        others = large.join(blocks, "centre").select(
            "centre", "node", "chunk", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.lit(False).alias("asks"))
        edges = edges.unionByName(materialize(
            confirmed(probes.unionByName(others), "centre", "chunk", "block"), "links").select("node", "root"))
    return edges.filter("node <> root").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Linked are texts with a Jaccard similarity of at least 0.75; a component's id is the smallest
    ``doc_id`` in it. Words are separated by ASCII white space, and A-Z count as lower case. Null and
    empty texts have no shingles and are linked with nothing. A row without an id has a null
    component and links nothing. Rows that repeat an id are all returned; ids should be unique, or
    else their texts count as one document's versions. Other columns are left out.
    """
    profiled = materialize(profiles(docs), "profiles")
    usable = profiled.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    sets = ["n_shingles", "print_a", "print_b"]
    classes = usable.groupBy(*sets).agg(F.min("doc_id").alias("class_id"))
    firsts = usable.select("doc_id", "pairs").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    met = gatherings(firsts)
    joined = connected_components(links(docs, met))
    named = classes.join(joined, classes["class_id"] == joined["node"], "left").select(
        *sets, F.coalesce("root", "class_id").alias("component_id"))
    rows = profiled.select("doc_id", *sets).join(named, sets, "left")
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return rows.select("doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id.

    Documents without an id or without words are kept.
    """
    found = near_duplicates(docs)
    dropped = found.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
