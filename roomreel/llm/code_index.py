"""Nearest neighbours by cosine with multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a code of signs, such that vectors
with a small angle differ in few bits. Codes are cut into substrings of 16 bits, and every record
batch of the table is indexed once for each substring. If two codes differ in at most ``radius``
bits, then in some substring they differ in at most ``radius / substrings`` bits (pigeonhole). So
probing each substring index that far finds every code within the radius. The vectors found are
then ranked by their exact cosine.

The radius suits most vectors. Queries with too few vectors inside, such as isolated ones in a table
of tight clusters, are searched again in the ring up to twice the radius, and so on until they have
enough or the ring reaches the longest distance.

The queries are a stated set. They are sent to all batches in blocks of bounded size, and each
batch answers with its best few, so neither vectors nor buckets are ever shuffled or gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.session import new_work_dir

#: Vectors that the rotation and the radius are fitted on.
SAMPLE = 4_000
#: Share of true neighbours that must lie within the radius, measured on the sample.
RECALL = 0.99
MOST_BITS = 256
SUBSTRING = 16
#: Query vectors sent to the tasks at a time.
QUERY_BLOCK = 20_000
ROUNDS = 30

BITS_SET = np.array([bin(i).count("1") for i in range(1 << SUBSTRING)], np.uint8)
FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.DoubleType())])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not only zeros."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))

#: All substrings by the number of bits they set, and how many set at most 0, 1, 2... of them.
FLIPPED = np.argsort(BITS_SET, kind="stable")
PROBES = np.cumsum(np.bincount(BITS_SET, minlength=SUBSTRING + 1))


@dataclass
class CodeModel:
    """Directions whose signs are the bits of a code, and the radius to search first."""

    directions: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        bits = vectors @ self.directions > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING)))
        return np.packbits(bits, axis=1).view(np.uint16)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(vectors: np.ndarray, neighbours: int, recall: float = RECALL) -> CodeModel:
    """Learn a rotation that brings directions close to the corners of a cube (iterative quantization),
    and the radius that holds the wanted share of the sample's own nearest neighbours. In the whole
    table neighbours are nearer than in a sample, so the radius errs on the safe side."""
    vectors = unit(vectors)
    size = min(vectors.shape[1], MOST_BITS)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :size]
    reduced = vectors @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
        rotation = (left @ right).T
    model = CodeModel(axes @ rotation, 0)
    codes = model.codes(vectors)
    distances = []
    for i in range(min(len(vectors), 500)):
        cosines = vectors @ vectors[i]
        cosines[i] = -2
        nearest = np.argsort(-cosines)[:min(neighbours, len(vectors) - 1)]
        distances += BITS_SET[codes[nearest] ^ codes[i]].sum(axis=1, dtype=int).tolist()
    model.radius = int(np.quantile(distances, recall, method="higher")) if distances else SUBSTRING * codes.shape[1]
    return model


class BatchIndex:
    """Substring indexes over the codes of one record batch."""

    def __init__(self, model: CodeModel, ids: np.ndarray, vectors: np.ndarray):
        self.model, self.ids, self.vectors = model, ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.codes = model.codes(vectors)
        self.tables = []
        for part in self.codes.T:
            # Rows by their substring, and where the bucket of every possible substring begins.
            borders = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << SUBSTRING))])
            self.tables.append((np.argsort(part, kind="stable"), borders))

    def within(self, code: np.ndarray, beyond: int, radius: int) -> np.ndarray:
        """Rows whose code differs in more than ``beyond`` and at most ``radius`` bits."""
        # Of codes within the radius, one substring at least differs in no more than an even share of the bits.
        flips = min(radius // len(self.tables), SUBSTRING)
        met = np.zeros(len(self.ids), bool)
        for (order, borders), part in zip(self.tables, code):
            buckets = FLIPPED[:PROBES[flips]] ^ part
            starts, sizes = borders[buckets], borders[buckets + 1] - borders[buckets]
            filled = sizes > 0
            starts, sizes = starts[filled], sizes[filled]
            met[order[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
        rows = np.flatnonzero(met)
        distances = BITS_SET[self.codes[rows] ^ code].sum(axis=1, dtype=int)
        return rows[(distances > beyond) & (distances <= radius)]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, count: int, beyond: int,
                radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the best rows in the ring but the query's own, ties to the smaller id."""
        rows = self.within(code, beyond, radius)
        rows = rows[self.ids[rows] != query_id]
        # Summed row by row, so that equal vectors get equal scores.
        scores = (self.vectors[rows] * query).sum(axis=1) / (self.lengths[rows] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[rows], -scores))
        best = best[np.sort(np.unique(self.ids[rows[best]], return_index=True)[1])[:count]]
        return self.ids[rows[best]], scores[best]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    A query has fewer rows only if the table has fewer candidates.
    Both tables have ``vec_id`` and ``embedding``; other columns don't matter. A row with the
    query's own id is no candidate. Null, zero and non-finite vectors take no part, nor do vectors
    of another length than most, or rows without an id. Equal scores go to the smaller id. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = asked.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common.n
    rows, asked = (x.filter(F.size("embedding") == size) for x in (rows, asked))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks()
    model = fit(_matrix(sample["embedding"].combine_chunks(), size), count, recall)

    longest = SUBSTRING * model.codes(np.zeros((1, size))).shape[1]
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    folder = new_work_dir(spark, "neighbours")
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        beyond, radius = -1, model.radius
        while beyond < longest and (part.num_rows or block == 0 and beyond < 0):
            _search(rows, part, model, size, count, beyond, radius).write.mode("append").parquet(folder)
            enough = spark.read.schema(FOUND).parquet(folder).groupBy("query_id").agg(
                F.count_distinct("vec_id").alias("count")).filter(F.col("count") >= count)
            part = part.filter(pc.invert(pc.is_in(part["vec_id"], enough.select("query_id").toArrow()["query_id"])))
            beyond, radius = radius, min(max(2 * radius, SUBSTRING), longest)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(FOUND).parquet(folder).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, asked: pa.Table, model: CodeModel, size: int, count: int, beyond: int,
            radius: int) -> DataFrame:
    ids = asked["vec_id"].to_numpy()
    sent = _matrix(asked["embedding"].combine_chunks(), size).astype(np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = model.codes(sent)
        for batch in batches:
            if not batch.num_rows:
                continue
            index = BatchIndex(model, batch.column(0).to_numpy(), _matrix(batch.column(1), size))
            found = [index.nearest(i, query, code, count, beyond, radius) for i, query, code in zip(ids, sent, codes)]
            if found:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(x) for x, _ in found])),
                    pa.array(np.concatenate([x for x, _ in found])),
                    pa.array(np.concatenate([x for _, x in found]))], names=FOUND.names)

    return rows.mapInArrow(search, FOUND)
