"""Shards of nearly equal size by a distributed histogram sort.

Documents get a sort key that begins with a checksum of their text, so equal texts lie next to each
other and mostly share a shard, and continues with a hash of their id, so even a text that a third
of all documents have can be divided. The borders between shards are found by counting: every round
adds up the exact bytes between candidate keys, and only the few intervals that hold a border are
divided further, until the border is within the tolerance or between two single keys. Each count is
one aggregation whose result has a fixed size. Only then are the rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.llm.columns import without
from roomreel.session import materialize

#: Hexadecimal digits that a round adds to the keys: 65,536 candidates in each open interval.
DIGITS = 4
#: Digits of a key: first those of the text's checksum, then those of the id's hash.
TEXT_DIGITS = 8
KEY_LENGTH = 24
#: Bytes by which a border may miss its exact place, as a share of a shard.
TOLERANCE = 0.001
#: The same where a border would otherwise divide documents with equal texts.
TEXT_TOLERANCE = 0.01
#: Rows numbered by one task.
ROWS_PER_TASK = 100_000

ADDED = ["size", "text_crc32", "shard", "slot"]


def borders(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` keys at which a new shard begins; ``keys`` has ``key`` and ``size``."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    goals = {n: total * n / shards for n in range(1, shards)}
    found: dict[int, str] = {}
    # Every open interval: the keys with a prefix, the bytes before them, and the borders inside.
    intervals = {"": (0, list(goals))}
    length = 0
    while intervals and length < KEY_LENGTH and total:
        rows = keys.filter(F.left("key", F.lit(length)).isin(list(intervals))) if length else keys
        length += DIGITS
        counted = rows.groupBy(F.left("key", F.lit(length)).alias("prefix")).agg(F.sum("size").alias("size"))
        counts: dict[str, list[tuple[str, int]]] = {}
        for row in counted.orderBy("prefix").toLocalIterator():
            counts.setdefault(row.prefix[:length - DIGITS], []).append((row.prefix, row["size"]))
        divided: dict[str, tuple[int, list[int]]] = {}
        for parent, (before, inside) in intervals.items():
            for prefix, size in counts[parent]:
                for n in [n for n in inside if before <= goals[n] < before + size]:
                    left, right = goals[n] - before, before + size - goals[n]
                    allowed = max(tolerance, TEXT_TOLERANCE if length == TEXT_DIGITS else 0) * total / shards
                    if min(left, right) <= allowed or length >= KEY_LENGTH:
                        found[n] = prefix if left <= right else prefix + "g"
                    else:
                        divided.setdefault(prefix, (before, []))[1].append(n)
                before += size
        intervals = divided
    return [found.get(n, "g") for n in goals]


def assign_shards(docs: DataFrame, shards: int = 24, tolerance: float = TOLERANCE, text: str = "text",
                  doc_id: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The size is the UTF-8 length of the text (null: none) plus 8 bytes; shards differ from the mean
    by the tolerance or by one document, whichever is more. Rows that repeat both id and text can't
    be told apart and stay together. Columns with the added names are replaced.
    """
    encoded = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = without(docs, [c for c in ADDED if c.lower() not in (text.lower(), doc_id.lower())])
    rows = rows.withColumns({"size": F.octet_length(encoded).cast("long") + 8, "text_crc32": F.crc32(encoded)})
    spread = F.lpad(F.hex(F.xxhash64(F.col(doc_id))), KEY_LENGTH - TEXT_DIGITS, "0")
    rows = rows.withColumn("_key", F.lower(F.concat(F.lpad(F.hex("text_crc32"), TEXT_DIGITS, "0"), spread)))
    rows = rows if keep_text else rows.drop(text)
    keys = materialize(rows.select(F.col("_key").alias("key"), "size"), "shard_keys")
    starts = borders(keys, shards, tolerance)

    def shard_of(key):
        return sum([(key >= F.lit(start)).cast("int") for start in starts], F.lit(0))

    # Slots are numbered in small parts of a shard, each after the rows of the parts before it.
    parts = max(1, -(-keys.count() // (shards * ROWS_PER_TASK)))

    def part_of(key):
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("_part")

    counts = keys.groupBy(shard_of(F.col("key")).alias("shard"), part_of("key")).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "_part", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = rows.withColumn("shard", shard_of(F.col("_key"))).withColumn("_part", part_of("_key"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key", doc_id)) - 1
    slotted = placed.withColumn("_row", within).join(offsets, ["shard", "_part"])
    first = [c for c in rows.columns if c != "_key"]
    return slotted.select(*[F.col(f"`{c}`") for c in first], "shard", (F.col("_before") + F.col("_row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write documents as one folder of Parquet files for each shard, in slot order."""
    placed = assign_shards(docs, shards)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
