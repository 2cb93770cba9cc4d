"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

A merge table has a useful property: a token sequence is what BPE produces exactly if every two
neighbouring tokens stay apart when their joint bytes are merged. So the possible encodings of a
text form a nondeterministic transducer: it stands somewhere inside a token (a node of the
vocabulary's prefix tree) and knows the token before it. `Transducer` determinises that machine
lazily: a state is the set of places where it can stand, and a transition is computed the first
time some text needs it. Each transition also says which token ends at that byte, if the text
ended there. Tokens are emitted as soon as all possibilities agree on them, which is a bounded
number of bytes later, so a very long text needs no more working memory than a short one.

Most of a text consists of words met before, whose ids are remembered. The new words of a batch of
texts are advanced through the transducer together, one byte of all of them at a time (`Moves` holds
the transitions in arrays for that). A Python worker keeps its transducer for the tasks that follow.

`decode_ids` turns ids back into text block by block. The incremental UTF-8 decoder holds back the
bytes of an unfinished character, so a character may be split over tokens and over blocks.
"""

from __future__ import annotations

import base64
import codecs
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns
from roomreel.llm.word_cache import WordCache

#: States are dropped and built anew beyond this count, to bound memory.
MAX_STATES = 300_000
#: Answers on neighbouring tokens that are remembered; they are needed only for new transitions.
MAX_NEIGHBOURS = 500_000
#: Pieces of up to so many bytes advance together, others one by one.
SHORT = 48
#: Characters of text whose new words are encoded together.
TEXTS = 4_000_000
#: Bytes after which tokens that are certain leave the working memory; ids decoded at a time.
BLOCK = 65_536

NEVER = sys.maxsize
#: Stands for "no token before": the start of a piece.
NONE = (1 << 24) - 1


def split_pattern() -> re.Pattern:
    r"""The pattern that cuts a text into the pieces which are merged separately.

    It is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`` with the
    classes spelled out: ``\w`` holds letters, numbers and ``_``, ``\d`` only decimal digits, and
    ``\s`` also the four separator controls, which Unicode doesn't count as white space.
    """
    others = "".join(chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No"))
    space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    letters, numbers = rf"[^\W\d_{others}]", rf"[\d{others}]"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?(?:[^\w{space}]|_)+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of ``<base64 of the token> <id>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Moves:
    """Transitions in arrays: an open-addressing hash table that answers many lookups at once."""

    def __init__(self, bits: int = 20):
        self.bits, self.used = bits, 0
        self.keys = np.zeros(1 << bits, np.uint32)  # 0 is free; keys are stored one higher
        self.values = np.zeros(1 << bits, np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``keys``, and the positions of those that the table lacks."""
        wanted, slots, last = keys + np.uint32(1), self._slot(keys), len(self.keys) - 1
        held = self.keys[slots]
        values = self.values[slots]
        absent, left = [np.flatnonzero(held == 0)], np.flatnonzero((held != wanted) & (held != 0))
        while len(left):
            slots[left] = (slots[left] + 1) & last
            held = self.keys[slots[left]]
            values[left] = self.values[slots[left]]
            absent.append(left[held == 0])
            left = left[(held != wanted[left]) & (held != 0)]
        return values, np.concatenate(absent)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct ``keys`` that the table lacks."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            old, held = self.keys, self.keys > 0
            old_keys, old_values = old[held] - np.uint32(1), self.values[held]
            self.__init__(max(self.bits + 1, (4 * (self.used + len(keys))).bit_length()))
            self.add(old_keys, old_values)
        self.used += len(keys)
        stored, slots, last = keys + np.uint32(1), self._slot(keys), len(self.keys) - 1
        while len(stored):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = stored[free]
            placed = self.keys[slots] == stored
            self.values[slots[placed]] = values[placed]
            stored, slots, values = stored[~placed], (slots[~placed] + 1) & last, values[~placed]


class Transducer:
    """Lazily determinised transducer from the bytes of a piece of text to token ids.

    States and tree nodes are numbers times 256, so that adding a byte gives the key of a
    transition in one flat dictionary.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.edges: dict[int, list[tuple[bytes, int]]] = {}
        self.tree: dict[int, int] = {}
        self.node_token, self.node_depth, self.node_open = [None], [0], [True]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                self.node_open[node >> 8] = True
                child = self.tree.get(node + byte)
                if child is None:
                    child = self.tree[node + byte] = len(self.node_token) << 8
                    self.node_token.append(None)
                    self.node_depth.append(depth)
                    self.node_open.append(False)
                node = child
            self.node_token[node >> 8] = rank
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first."""
        self.neighbours: dict[int, bool] = {}
        self.moves: dict[int, int] = {}
        self.shared_moves = Moves()
        self.numbers: dict[tuple[int, ...], int] = {}
        self.places: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self._state((NONE,), NONE)

    def _state(self, places: tuple[int, ...], ends: int) -> int:
        """The state of standing at any of ``places``, each a tree node and the token before it."""
        state = self.numbers.get(places)
        if state is None:
            state = self.numbers[places] = len(self.places) << 8
            self.places.append(places)
            self.ends.append(ends)
        return state

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that lie at one edge of a token while it is merged, each with the rank that ends it."""
        found = self.edges.get(2 * token + right)
        if found is None:
            data, at_edge, found = self.tokens[token], -1 if right else 0, []
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 1:
                part = parts[at_edge]
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if parts[at_edge] != part:
                    found.append((part, rank))
            found.append((parts[0], NEVER))
            self.edges[2 * token + right] = found
        return found

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border."""
        if left == NONE:
            return True
        known = self.neighbours.get(left << 24 | right)
        if known is None:
            lefts, rights, i, j, known = self._edge(left, True), self._edge(right, False), 0, 0, True
            while known:
                (a, a_ends), (b, b_ends) = lefts[i], rights[j]
                joined = self.ranks.get(a + b, NEVER)
                # Of equal merges the leftmost comes first.
                known = not (joined < a_ends and joined <= b_ends and joined < NEVER)
                if a_ends == b_ends == NEVER:
                    break
                i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)
            if len(self.neighbours) >= MAX_NEIGHBOURS:
                self.neighbours.clear()
            self.neighbours[left << 24 | right] = known
        return known

    def _step(self, state: int, byte: int) -> int:
        """Compute the transition of a state on a byte."""
        places, ends = [], None
        for place in self.places[state >> 8]:
            child = self.tree.get((place >> 24) + byte)
            if child is None:
                continue
            token = self.node_token[child >> 8]
            if token is not None and ends is None and self._apart(place & NONE, token):
                ends = token
            if self.node_open[child >> 8]:
                places.append(child << 24 | place & NONE)
        if ends is None:
            raise ValueError("the vocabulary lacks single bytes")
        places.append(ends)
        return self._state(tuple(places), ends)

    def encode(self, data: bytes) -> list[int]:
        """The token ids of one piece."""
        if len(self.places) > MAX_STATES:
            self.restart()
        state, path, moves, ids = 0, [], self.moves, []
        for start in range(0, len(data), BLOCK):
            if start:
                certain = self._certain(state, path)
                ids += self._read(path, certain)
                del path[:certain]
            for byte in data[start:start + BLOCK]:
                before = state
                state = moves.get(before + byte)
                if state is None:
                    state = moves[before + byte] = self._step(before, byte)
                path.append(state)
        return ids + self._read(path, len(path))

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of many pieces in a row, and how many each has."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-sizes, kind="stable")
        order = order[(sizes[order] <= SHORT) & (sizes[order] > 0)]
        # Long pieces first: the other steps may start the states anew in between, but not within one.
        alone = {i: self.encode(pieces[i]) for i in np.flatnonzero(sizes > SHORT).tolist()}
        counts = np.zeros(len(pieces), np.int64)
        for i, ids in alone.items():
            counts[i] = len(ids)
        found = self._together(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[order], sizes[order])
        for which, _ in found:
            counts[order[which]] += 1
        ids, last = np.zeros(counts.sum(), np.uint32), np.cumsum(counts) - 1
        for back, (which, tokens) in enumerate(found):
            ids[last[order[which]] - back] = tokens
        for i, own in alone.items():
            ids[last[i] + 1 - len(own):last[i] + 1] = own
        return ids, counts

    def _together(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Advance pieces, longest first, side by side. Item ``n`` of the result has the pieces with
        more than ``n`` tokens, and the token of each that is the ``n``-th from its end."""
        if len(self.places) > MAX_STATES:
            self.restart()
        if not len(sizes):
            return []
        ends = np.zeros((sizes[0], len(sizes)), np.uint32)
        states, known = np.zeros(len(sizes), np.uint32), np.array(self.ends, np.uint32)
        for at in range(sizes[0]):
            active = int(np.searchsorted(-sizes, -at))  # those with more than ``at`` bytes
            keys = states[:active] + data[starts[:active] + at]
            states, absent = self.shared_moves.find(keys)
            if len(absent):
                new, which = np.unique(keys[absent], return_inverse=True)
                after = np.array([self._step(key & ~255, key & 255) for key in new.tolist()], np.uint32)
                self.shared_moves.add(new, after)
                states[absent] = after[which]
                known = np.concatenate([known, np.array(self.ends[len(known):], np.uint32)])
            ends[at, :active] = known[states >> 8]
        found, which, borders = [], np.arange(len(sizes)), sizes
        while len(which):
            tokens = ends[borders - 1, which]
            found.append((which, tokens))
            borders = borders - self.sizes[tokens]
            which, borders = which[borders > 0], borders[borders > 0]
        return found

    def _certain(self, state: int, path: list[int]) -> int:
        """The last border that every possible encoding shares."""
        borders = {len(path) - self.node_depth[place >> 32] for place in self.places[state >> 8]}
        while len(borders) > 1:
            last = max(borders)
            borders.remove(last)
            borders.add(last - len(self.tokens[self.ends[path[last - 1] >> 8]]))
        return borders.pop()

    def _read(self, path: list[int], border: int) -> list[int]:
        """The tokens up to a border, found from its end."""
        ids, ends, tokens = [], self.ends, self.tokens
        while border:
            token = ends[path[border - 1] >> 8]
            ids.append(token)
            border -= len(tokens[token])
        ids.reverse()
        return ids


class Encoder:
    """Texts to packed token ids (little-endian unsigned 32-bit integers)."""

    def __init__(self, rank_lines: bytes):
        self.transducer = Transducer(read_ranks(rank_lines))
        self.pieces = split_pattern()
        self.words = WordCache(self._pack, self._pack)

    def _split(self, text: str) -> list[str]:
        # Letters after at most one space are a single piece; a line break before or a mark after them is another.
        if text[0] == "\n" and text[1:2].isalnum():
            return ["\n", *self._split(text[1:])]
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text]
        if text[-1] in ".,;:!?" and text[1:-1].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [text[:-1], text[-1]]
        return self.pieces.findall(text)

    def _pack(self, texts: list[str]) -> list[bytes]:
        """The packed ids of texts that begin and end where pieces do."""
        split = [self._split(text) if text else [] for text in texts]
        ids, counts = self.transducer.encode_all([piece.encode("utf-8", "replace") for pieces in split for piece in pieces])
        packed = ids.astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, split)])] * 4
        return [packed[start:end] for start, end in zip(ends.tolist(), ends[1:].tolist())]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Encode texts."""
        return self.words.encode(texts)

    def encode(self, text: str) -> bytes:
        """Encode one text."""
        return self.encode_texts([text])[0]


@lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> Encoder:
    """The encoder that a Python worker keeps for the tasks that follow."""
    return Encoder(rank_lines)


@lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> list[bytes]:
    ranks = read_ranks(rank_lines)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_ids(packed: bytes, tokens: list[bytes]) -> Iterator[str]:
    """Yield the text of packed ids block by block; bytes that are no UTF-8 become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(packed), 4 * BLOCK):
        ids = array("I", packed[start:start + 4 * BLOCK])
        if sys.byteorder == "big":
            ids.byteswap()
        yield decoder.decode(b"".join([tokens[i] for i in ids]))
    yield decoder.decode(b"", True)


def _text(packed: bytes, tokens: list[bytes]) -> str:
    return "".join(decode_ids(packed, tokens))


def encode(docs: DataFrame, rank_lines: bytes, text: str = "text", into: str = "token_ids",
           decoded: str | None = None, keep_text: bool = True) -> DataFrame:
    """Add the packed token ids of every whole text, without special tokens.

    ``rank_lines`` is the content of a rank file (a vocabulary of fixed size, sent with the task).
    With ``decoded``, a column of that name gets the text decoded from the ids again, in the same
    pass. A null text counts as empty and gets no ids. A column that has the name of an added one
    is replaced.
    """
    added = [T.StructField(into, T.BinaryType()), *([T.StructField(decoded, T.StringType())] if decoded else [])]

    def compute(texts: pa.Array) -> list:
        packed, batch, size = [], [], 0
        for text in texts:
            batch.append(text.as_py() or "")
            size += len(batch[-1])
            if size > TEXTS:
                packed += _encoder(rank_lines).encode_texts(batch)
                batch, size = [], 0
        packed += _encoder(rank_lines).encode_texts(batch)
        return [packed, [_text(x, _tokens(rank_lines)) for x in packed]][:len(added)]

    return add_columns(docs, text, T.StructType(added), compute, keep_text)


def decode(rows: DataFrame, rank_lines: bytes, token_ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids give an empty text."""
    def compute(packed: pa.Array) -> list:
        return [[_text(x.as_py() or b"", _tokens(rank_lines)) for x in packed]]

    return add_columns(rows, token_ids, T.StructType([T.StructField(into, T.StringType())]), compute)
