"""Token ids in binary files: frequent ids in one byte, decoded by table lookup.

`write_tokens` encodes texts and writes their ids in ascending order of the document id:

* ``ranks/``: a small Parquet table with every id that occurs and its rank, the most frequent first.
* ``blocks/``: binary files. A block holds about `BLOCK_IDS` ids as ranks of one to four bytes. The
  lengths stand apart in control bytes, two bits for each rank, so a reader takes four lengths at a
  time from a table and then gathers all ranks of the block at once.

Layout of a block, all numbers little-endian: `HEADER`, then for each document its id (int64), a
byte that is 0 if that id is null, and its count of ids (int64); then the control bytes; then the
ranks. A line feed ends it. Spark writes the files as text lines, whose bytes it leaves as they are,
so a task that fails or runs twice leaves nothing behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roomreel.llm.columns import add_columns
from roomreel.llm.word_cache import WordCache
from roomreel.session import materialize

#: Ids after which a block ends (a document is never split), and blocks in a file.
BLOCK_IDS, FILE_BLOCKS = 1_000_000, 32
#: Magic bytes, partition, ids before the block in its partition, documents, ids, bytes of ranks.
HEADER = struct.Struct("<4sIQQQQ")
MAGIC = b"FRB1"
#: Compresses ids between the encoder and the files.
CODEC = "zstd"
#: Before compressed ids: the bytes of one id and of all ids.
PACKED = struct.Struct("<BQ")
#: Characters of texts that are encoded together, and new words that the library gets at once: a Python
#: worker keeps much of the memory that its largest call took.
PART_CHARS, PART_WORDS = 1_000_000, 10_000

#: Lengths of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that `encode_ranks` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    # A window of four bytes begins at every byte; what belongs to later ranks is masked out.
    windows = np.ndarray((len(data),), "<u4", data + b"\0\0\0\0", strides=(1,))
    return windows[starts] & MASKS[lengths]


class LibraryEncoder:
    """Ids by the tokenizers library, new words together, packed as ``kind`` says: in two bytes if
    the vocabulary allows it, else in four."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.library.get_vocab()
        self.begins = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.kind = "<u2" if len(self.begins) <= 1 << 16 else "<u4"
        # Byte-level vocabularies write a space and a line break as these two letters.
        self.begins[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.words = WordCache(self._texts, self._words, self.kind)

    def _texts(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, a part of the texts at a time."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts):
            if chars + len(text) > PART_CHARS and end > start:
                found += self.words.encode(texts[start:end])
                start, chars = end, 0
            chars += len(text)
        return found + self.words.encode(texts[start:]) if texts else []

    def _words(self, words: list[str]) -> list[bytes]:
        return [ids for start in range(0, len(words), PART_WORDS) for ids in self._joined(words[start:start + PART_WORDS])]

    def _joined(self, words: list[str]) -> list[bytes]:
        """The words as one text, cut again at the ids that begin with a space or line break."""
        ids = np.array(self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, self.kind)
        cuts = np.flatnonzero(self.begins[ids])
        if len(cuts) != len(words):
            return self._texts(words)
        packed, cuts = ids.tobytes(), [*(ids.itemsize * cuts).tolist(), ids.nbytes]
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> LibraryEncoder:
    """The encoder that a Python worker keeps for the tasks that follow."""
    return LibraryEncoder(tokenizer_json)


def _packed(ids: bytes, kind: str) -> bytes:
    return PACKED.pack(int(kind[-1]), len(ids)) + pa.Codec(CODEC, 1).compress(ids, asbytes=True)


def _ids_column(docs: DataFrame, tokenizer_json: str, id_column: str, text: str, end_id: int | None) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of each text with the end id, packed and compressed for the way."""
    def compute(texts: pa.Array) -> list:
        encoder = _encoder(tokenizer_json)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        return [[_packed(ids + end, encoder.kind) for ids in encoder.encode([x.as_py() or "" for x in texts])]]

    rows = docs.select(docs[f"`{id_column}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return add_columns(rows, "text", T.StructType([T.StructField("ids", T.BinaryType())]), compute, keep_source=False)


def _unpacked(value: bytes) -> np.ndarray:
    """The ids that `_packed` compressed."""
    width, size = PACKED.unpack_from(value)
    return np.frombuffer(pa.Codec(CODEC).decompress(value[PACKED.size:], size), f"<u{width}") if size else np.zeros(0, "<u2")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            found = np.bincount(_unpacked(packed.as_py()))
            if len(found) > len(counts):
                counts = np.concatenate([counts, np.zeros(len(found) - len(counts), np.int64)])
            counts[:len(found)] += found
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], names=["id", "n"])


def _block(partition: int, start: int, docs: list[tuple[int | None, np.ndarray]], rank_of: np.ndarray) -> bytes:
    ids = np.concatenate([ids for _, ids in docs])
    control, data = encode_ranks(rank_of[ids])
    return b"".join([
        HEADER.pack(MAGIC, partition, start, len(docs), len(ids), len(data)),
        np.array([doc or 0 for doc, _ in docs], "<i8").tobytes(),
        np.array([doc is not None for doc, _ in docs], np.uint8).tobytes(),
        np.array([len(ids) for _, ids in docs], "<i8").tobytes(), control, data])


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, id_column: str = "doc_id", text: str = "text",
                 end_id: int | None = 0) -> None:
    """Write the token ids of all texts to the new folder ``path``, ordered by document id.

    ``tokenizer_json`` is the content of a byte-level tokenizer file. ``end_id`` is appended to each
    document. A null text counts as empty. Rows with a null id come first; rows that share an id all
    stay, ordered by their ids. Other columns aren't written. An empty table gives no blocks.
    """
    encoded = materialize(_ids_column(docs, tokenizer_json, id_column, text, end_id), "token_ids")
    counts = encoded.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the vocabulary, whatever the size of the corpus.
    order = [row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()]
    ranks = docs.sparkSession.createDataFrame(pa.table({"rank": pa.array(range(len(order)), pa.int64()),
                                                        "id": pa.array(order, pa.int64())}))
    ranks.coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(order, default=0) + 1, np.uint32)
    rank_of[order] = np.arange(len(order))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, start, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc, ids in zip(*batch.columns):
                held.append((doc.as_py(), _unpacked(ids.as_py())))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([_block(partition, start, held, rank_of)])], names=["block"])
                    start, held, size = start + size, [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_block(partition, start, held, rank_of)])], names=["block"])

    order_by = ["doc_id", F.crc32("ids")]
    ordered = encoded.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string").alias("value")).write.option(
        "maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/blocks")


def _blocks(content: bytes) -> Iterator[tuple[tuple, int]]:
    """The header of every block in a file, and where its body begins."""
    at = 0
    while at < len(content):
        header = HEADER.unpack_from(content, at)
        if header[0] != MAGIC:
            raise ValueError("not a block of token ids")
        _, _, _, documents, ids, size = header
        yield header, at + HEADER.size
        at += HEADER.size + 17 * documents + -(-ids // 4) + size + 1


def _partition_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            found = [(header[1], header[4]) for header, _ in _blocks(content.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 2,
                                             names=["partition", "n"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read what `write_tokens` wrote: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit), one row for each document."""
    ranks = spark.read.schema("rank long, id long").parquet(f"{path}/ranks").orderBy("rank").toArrow()
    id_of = ranks.column("id").to_numpy().astype("<u4")  # one row for each id of the vocabulary
    files = spark.read.format("binaryFile").load(f"{path}/blocks").select("content")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                content = value.as_py()
                for (_, partition, start, documents, count, size), at in _blocks(content):
                    doc_ids = np.frombuffer(content, "<i8", documents, at)
                    known = np.frombuffer(content, np.uint8, documents, at + 8 * documents)
                    counts = np.frombuffer(content, "<i8", documents, at + 9 * documents)
                    data = at + 17 * documents + -(-count // 4)
                    ids = id_of[decode_ranks(content[at + 17 * documents:data], content[data:data + size], count)].tobytes()
                    ends = np.cumsum(counts)
                    starts = ends - counts
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(documents, partition, np.int64)), pa.array(doc_ids, mask=known == 0),
                        pa.array(start + starts), pa.array(counts),
                        pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                        names=["partition", "doc_id", "start", "n_tokens", "ids"])

    # One row for each partition that was written.
    sizes = files.mapInArrow(_partition_sizes, "partition long, n long").groupBy("partition").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("partition", F.coalesce(before, F.lit(0)).alias("before"))
    found = files.mapInArrow(documents, "partition long, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "partition").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
