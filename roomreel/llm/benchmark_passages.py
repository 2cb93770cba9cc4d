"""Finding benchmark passages in training documents with suffix arrays.

Every record batch of documents is one shard. Its words become numbers, and the positions from
which a passage could start are sorted by the words that follow them: the shard's suffix array.
Every suffix of the benchmark items is then looked up by binary search. Positions found one after
the other along the same item are joined, which gives the longest verbatim matches and where they
lie. Documents never leave their task, so there is no shuffle, and a shard needs memory for one
batch only.

An item may repeat a window, and so may a document. Every different window is looked up once, and a
place in a document counts once for each item: the match runs on in the item as long as it can, and
begins anew with the window's first place in the item. Repeated words so make no pairs of places.

A word that no benchmark item has can't be part of a match. Suffixes that reach such a word before
a whole window has passed are left out before sorting.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns
from roomreel.session import materialize

#: Consecutive words that make a match.
WINDOW = 10
#: Benchmark text sent to the tasks at a time; a larger benchmark takes more passes.
BLOCK_BYTES = 32_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("item_word", T.LongType()),
        T.StructField("doc_word", T.LongType()),
        T.StructField("n_words", T.LongType())]))),
    T.StructField("_hit_words", T.BinaryType()),
])


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Passages:
    """The windows of a block of benchmark items, ready to be looked up."""

    items: list[tuple[str | None, bytes | None]]
    window: int
    numbers: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        starts, owners, first, last, lengths = [], [], [], [], []
        for owner, (_, text) in enumerate(self.items):
            codes = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            size = min(self.window, len(codes))
            for start in range(len(codes) - size + 1 if codes else 0):
                part = codes[start:start + size]
                first.append(part + [0] * (self.window - size))
                last.append(part + [0xFFFFFFFF] * (self.window - size))
                starts.append(start)
                owners.append(owner)
                lengths.append(size)
        owners, starts, lengths = (np.array(x, np.int64) for x in (owners, starts, lengths))
        first, last = self._keys(first), self._keys(last)
        # Windows with equal bounds are equal; each keeps its items with the first place in them.
        _, kept, self.window_at = np.unique(np.stack([first, last], axis=1).view(f"V{8 * self.window}").ravel(),
                                            return_index=True, return_inverse=True)
        self.first, self.last, self.lengths = first[kept], last[kept], lengths[kept]
        self.shortest = int(lengths.min()) if len(lengths) else 0
        order = np.lexsort((starts, owners, self.window_at))
        different = np.ones(len(order), bool)
        different[1:] = np.diff(self.window_at[order]).astype(bool) | np.diff(owners[order]).astype(bool)
        self.repeats = np.zeros(len(self.items), bool)
        self.repeats[owners[order[~different]]] = True
        order = order[different]
        self.users, self.user_starts = owners[order], starts[order]
        self.user_from = np.searchsorted(self.window_at[order], np.arange(len(kept) + 1))
        self.item_from = np.searchsorted(owners, np.arange(len(self.items) + 1))

    def _keys(self, rows) -> np.ndarray:
        """Rows of word numbers as byte strings that sort the same way."""
        rows = np.ascontiguousarray(np.array(rows, ">u4").reshape(-1, self.window))
        return rows.view(f"S{4 * self.window}").ravel()

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (different window, position in ``codes``) where a window occurs."""
        ends = np.where(codes == 0, np.arange(len(codes)), len(codes))
        ends = np.minimum.accumulate(ends[::-1])[::-1]
        suffixes = np.flatnonzero(ends - np.arange(len(codes)) >= max(1, self.shortest))
        if not len(suffixes) or not len(self.first):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        padded = np.concatenate([codes, np.zeros(self.window, codes.dtype)])
        ahead = np.lib.stride_tricks.sliding_window_view(padded, self.window)[suffixes]
        ahead = np.where(np.arange(self.window) < (ends[suffixes] - suffixes)[:, None], ahead, 0)
        keys = self._keys(ahead)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        counts = high - low
        windows = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return windows, suffixes[low[windows] + within]

    def places(self, windows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in it, length and position for every item that has a found window, sorted by item and position."""
        counts = self.user_from[windows + 1] - self.user_from[windows]
        found = np.repeat(np.arange(len(windows)), counts)
        within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        users = self.user_from[windows[found]] + within
        owner, start, at, windows = self.users[users], self.user_starts[users], at[found], windows[found]
        order = np.lexsort((at, owner))
        owner, start, at, windows = owner[order], start[order], at[order], windows[order]
        # Where an item repeats windows, go on from the place before if the item does.
        for i in np.flatnonzero(self.repeats[owner[1:]] & (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + 1)).tolist():
            following = self.item_from[owner[i]] + start[i] + 1
            if following < self.item_from[owner[i] + 1] and self.window_at[following] == windows[i + 1]:
                start[i + 1] = start[i] + 1
        return owner, start, self.lengths[windows], at


@lru_cache(maxsize=2)
def _passages(items: tuple, window: int) -> Passages:
    return Passages(list(items), window)


def _find(texts: list[bytes | None], passages: Passages, hits: list[bytes | None]) -> list[list]:
    """The columns of FOUND for a shard; ``hits`` marks words that earlier blocks have hit."""
    number = passages.numbers.get
    coded = []
    for text in texts:
        words = words_of(text)
        coded += [np.fromiter(map(number, words, repeat(0)), np.uint32, len(words)), np.zeros(1, np.uint32)]
    sizes = np.array([len(x) for x in coded[::2]], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:len(sizes)]
    windows, at = passages.search(np.concatenate(coded) if coded else np.empty(0, np.uint32))
    # Windows that follow each other both in the item and in the document are one match.
    owner, start, length, at = passages.places(windows, at)
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1) | (start[1:] != start[:-1] + 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(at))[:len(firsts)] - 1
    doc = np.searchsorted(begins, at[firsts], "right") - 1
    matches: list[list] = [[] for _ in texts]
    marks: dict[int, np.ndarray] = {}
    for d, i, j in zip(doc.tolist(), firsts.tolist(), lasts.tolist()):
        word, end = int(at[i] - begins[d]), int(at[j] + length[j] - begins[d])
        matches[d].append({"item_id": passages.items[owner[i]][0], "item_word": int(start[i]), "doc_word": word,
                           "n_words": end - word})
        marks.setdefault(d, np.zeros(sizes[d], bool))[word:end] = True
    packed = list(hits)
    n_hit = []
    for d, size in enumerate(sizes.tolist()):
        mark = marks.get(d)
        if hits[d]:
            before = np.unpackbits(np.frombuffer(hits[d], np.uint8), count=size).astype(bool)
            mark = before if mark is None else mark | before
        n_hit.append(0 if mark is None else int(mark.sum()))
        packed[d] = None if mark is None else np.packbits(mark).tobytes()
    return [sizes.tolist(), n_hit, matches, packed]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
                  block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """Add to every document the benchmark passages in it.

    ``items`` has the columns ``item_id`` and ``text``. A match is ``window`` consecutive words, or
    all words of a shorter item. Added are ``n_words``, ``n_hit`` (words inside any match) and
    ``matches``, the longest verbatim matches with their places, counted in words from 0. Documents
    and items without words match nothing. An item without an id still marks words and is listed
    with a null id. Columns with the added names are replaced.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    earlier = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = tuple((row.item_id, None if row.text is None else bytes(row.text)) for row in part.collect())
        docs = _one_pass(docs if earlier is None else earlier, sent, window, text, earlier is not None,
                         keep_text or block < blocks - 1)
        if blocks > 1:
            earlier = docs = materialize(docs, "benchmark_passages")
    return docs.drop("_hit_words")


def _one_pass(docs: DataFrame, items: tuple, window: int, text: str, again: bool, keep_text: bool) -> DataFrame:
    source = "_text_and_found"
    fields = [F.col(f"`{text}`").cast("binary").alias("text")]
    fields += [F.col("_hit_words"), F.col("matches")] if again else []
    rows = docs.withColumn(source, F.struct(*fields))
    rows = rows if keep_text else rows.drop(text)

    def compute(column: pa.StructArray) -> list:
        texts = column.field(0).to_pylist()
        hits = column.field(1).to_pylist() if again else [None] * len(texts)
        found = _find(texts, _passages(items, window), hits)
        if again:
            found[2] = [(old or []) + new for old, new in zip(column.field(2).to_pylist(), found[2])]
        return found

    return add_columns(rows, source, FOUND, compute, keep_source=False)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window of words with any benchmark item; columns stay as they are."""
    kept = "_document"
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(kept), docs["text"])
    found = find_passages(rows, items, window, keep_text=False)
    return found.filter(F.col("n_hit") == 0).select(f"{kept}.*")
