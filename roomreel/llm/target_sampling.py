"""Draw the documents that are most like a target text collection, by importance resampling.

Words (or runs of words) are hashed into buckets. A bucket's gain says how much more frequent it is in
the target than in the documents; a document's weight is the sum of the gains of its features. Adding
Gumbel noise to the weights and taking the highest scores draws without replacement, each document in
proportion to its weight's exponential.

The cutoff of the draw is found without sorting all scores: a quantile sketch proposes a bracket, exact
counts of the rows outside show whether the cutoff lies in it (else it is widened), and only the rows
inside are sorted. The drawn rows are then numbered in ranges, each by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns, without
from roomreel.session import materialize

BUCKETS = 10_000
#: Share of the rows between the two scores that the sketch proposes first.
BRACKET = 0.002
#: Lower-cases A-Z and blanks all other ASCII but digits and letters, so that `split` finds the words.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def buckets(text: bytes, longest: int = 1) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words of a UTF-8 text, repeats included."""
    words = text.translate(_WORD_BYTES).split()
    found = [crc32(word) for word in words]
    for size in range(2, longest + 1):
        found += [crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return np.array(found, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1) -> np.ndarray:
    """How many features all texts have in each bucket. A null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(buckets(value.as_py() or b"", longest), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int64()), pa.array(total)], names=["bucket", "n"])

    found = docs.select(docs[f"`{text}`"].cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1,000 times the logarithm of how much more
    frequent it is in the target, one feature being added to every bucket of both."""
    ratio = (target + 1.0) * (source.sum() + float(BUCKETS)) / ((source + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, id_column: str = "doc_id", text: str = "text",
                    longest: int = 1, keep_text: bool = True) -> DataFrame:
    """Add ``n_features``, ``weight`` and ``score`` (the weight plus noise that the seed and id decide)."""
    added = T.StructType([T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())])

    def compute(texts: pa.Array) -> list:
        found = [buckets((x.as_py() or "").encode("utf-8", "replace"), longest) for x in texts]
        return [[len(x) for x in found], [int(gains[x].sum()) for x in found]]

    scored = add_columns(without(docs, ["score"]), text, added, compute, keep_text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long"))


def _numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """Number rows from 1 in an order. Each range of it is sorted and numbered by its own task."""
    part, at = f"{into}_part", f"{into}_at"
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias(part), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias(at))
    ranged = materialize(ranged, "numbered")
    sizes = ranged.groupBy(part).agg(F.count("*").alias("n"))  # one row for each range
    before = F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(part, F.coalesce(before, F.lit(0)).alias("before"))
    return ranged.join(F.broadcast(offsets), part).withColumn(into, F.col("before") + F.col(at) + 1).drop("before", part, at)


def cutoff_score(rows: DataFrame, count: int, total: int, score: str = "score", share: float = BRACKET) -> int:
    """The ``count``-th highest score of ``total`` rows (``count`` from 1 to ``total``)."""
    value, place = F.col(score), 1 - count / total
    while True:
        low, high = (min(max(x, 0.0), 1.0) for x in (place - share, place + share))
        accuracy = int(min(10 / share, 1_000_000))
        low, high = rows.agg(F.percentile_approx(value, [low, high], accuracy)).first()[0]
        above, inside = rows.agg(F.count_if(value > high), F.count_if(value.between(low, high))).first()
        if above < count <= above + inside:
            break
        share *= 4
    inside = rows.filter(value.between(low, high)).groupBy(score).agg(F.count("*").alias("n"))
    # Scores are whole numbers, so the bracket is sorted by its distinct ones, however many rows tie.
    running = F.sum("n").over(Window.orderBy(value.desc()))
    return inside.select(score, running.alias("reached")).filter(F.col("reached") >= count - above).agg(F.max(score)).first()[0]


def draw(scored: DataFrame, percent: int, least_features: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the drawn rows by falling score and then rising id, null for others.

    Drawn are ``percent`` of the rows with ``least_features`` or more, rounded down. Rows that share
    both score and id are ranked in any order. ``scored`` is read several times, so write it first.
    """
    scored = without(scored, ["rank"])
    able = F.col("n_features") >= least_features
    total = scored.filter(able).count()
    count = total * percent // 100
    if not count:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    reaches = F.coalesce(able & (F.col("score") >= cutoff_score(scored.filter(able), count, total)), F.lit(False))
    ranked = _numbered(scored.filter(reaches), [F.col("score").desc(), F.col(f"`{id_column}`").asc()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.unionByName(scored.filter(~reaches).withColumn("rank", F.lit(None).cast("long")))
