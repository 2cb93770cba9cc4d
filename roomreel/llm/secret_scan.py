"""Secret scanning with one minimised automaton for all rules.

The rules are regular expressions over bytes. `compile_rules` turns them into a single
nondeterministic automaton, makes it deterministic by subset construction, minimises it, and keeps
the result as one flat array of transitions. It reads a text once, from its end to its start, and
thereby knows for every position which rules have a match that starts there. The matches
themselves (leftmost, longest, not overlapping within a rule) are then read off with a small
forward automaton for each rule, which only looks at bytes of matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns

REPEAT_LIMIT = 1000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` then ``body``; matches whose body is shorter than ``min_body`` are dropped.
    With a ``min_body`` of 0 the head alone is a match, and the body only extends it.

    Patterns know literals, ``\\xHH``, ``[...]`` classes, ``(a|b)``, and ``? * + {n} {n,} {n,m}``.
    ``any_case`` makes letters of the head match in either case. Prefer ``min_body`` to a counted
    repeat: each count multiplies the states of the combined automaton.
    """

    kind: str
    head: str
    body: str
    min_body: int = 1
    any_case: bool = False


_BREAK = r"(\x0D?\x0A|(\\r)?\\n)"  # a line break, also one written as an escape in a string
_KEY_LABEL = "([A-Z]+ )*PRIVATE KEY-----"
#: What follows the first line of a private key: all up to its last line, if no sentence ends in between.
_WHOLE_KEY = r"((-?-?-?-?)([\x00-,/-\xFF]|\x2E+[!-,/-\xFF]))*-----END " + _KEY_LABEL
#: Without a last line: header fields, long base64 runs, and a shorter one that fills the rest of its line.
_CUT_KEY = (rf"(({_BREAK}[A-Z][A-Za-z]*-[A-Za-z-]+:[\x00-\x09\x0B\x0C\x0E-[\x5D-\xFF]*)+{_BREAK}?)?"
            r"""(([\x20\x09\x0D\x0A"',>#*|]|\\[nrt])+[A-Za-z0-9+/]{32,}=*)*"""
            rf"""({_BREAK}[\x20\x09]*[A-Za-z0-9+/]+(=+|["']|{_BREAK}))?""")

#: Assignments of a password or key, cloud access keys and long hexadecimal strings, then tokens of
#: common services, signed web tokens and private keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6, True),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]{24,}"),
    Rule("github", "", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\x2EeyJ[A-Za-z0-9_-]+\x2E[A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN " + _KEY_LABEL, f"({_WHOLE_KEY}|{_CUT_KEY})", 0),
)


class _Parser:
    """Regular expression to a tree of ("set", bytes), ("seq", items), ("alt", items), ("repeat", item, least, most)."""

    def __init__(self, pattern: str, any_case: bool):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def _peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def _take(self) -> str:
        char = self._peek()
        self.at += 1
        if char == "\\":
            char = self.text[self.at]
            self.at += 1
            if char == "x":
                char = chr(int(self.text[self.at:self.at + 2], 16))
                self.at += 2
        return char

    def _set(self, chars: set[str]) -> tuple:
        if self.any_case:
            chars = {x for c in chars for x in (c.lower(), c.upper())}
        return "set", frozenset(map(ord, chars))

    def alternatives(self) -> tuple:
        branches = [[]]
        while self._peek() not in ("", ")"):
            if self._peek() == "|":
                self.at += 1
                branches.append([])
            else:
                branches[-1].append(self._repeated())
        return "alt", [("seq", branch) for branch in branches]

    def _repeated(self) -> tuple:
        item = self._atom()
        while self._peek() and self._peek() in "?*+{":
            mark = self._take()
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[mark]
            if mark == "{":
                end = self.text.index("}", self.at)
                low, comma, high = self.text[self.at:end].partition(",")
                least, most = int(low), int(high) if high else None if comma else int(low)
                self.at = end + 1
            if max(least, most or 0) > REPEAT_LIMIT:
                raise ValueError(f"a repeat of more than {REPEAT_LIMIT}")
            item = "repeat", item, least, most
        return item

    def _atom(self) -> tuple:
        if self._peek() == "(":
            self.at += 1
            inside = self.alternatives()
            self.at += 1
            return inside
        if self._peek() != "[":
            return self._set({self._take()})
        self.at += 1
        chars: set[str] = set()
        while self._peek() != "]":
            char = self._take()
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                chars |= set(map(chr, range(ord(char), ord(self._take()) + 1)))
            else:
                chars.add(char)
        self.at += 1
        return self._set(chars)


def parse(pattern: str, any_case: bool = False) -> tuple:
    return _Parser(pattern, any_case).alternatives()


class _Nfa:
    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.on) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Add ``tree`` after the state ``start``; returns the state behind it."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            self.on[start] = tree[1], end
            after = self.state()
            self.free[end].append(after)
            return after
        if kind == "seq":
            for item in reversed(tree[1]) if backwards else tree[1]:
                start = self.add(item, start, backwards)
            return start
        if kind == "alt":
            end = self.state()
            for item in tree[1]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(item, first, backwards)].append(end)
            return end
        _, item, least, most = tree
        for _ in range(least):
            start = self.add(item, start, backwards)
        if most is None:
            loop, end = self.state(), self.state()
            self.free[start].append(loop)
            first = self.state()
            self.free[loop] += [first, end]
            self.free[self.add(item, first, backwards)].append(loop)
            return end
        end = self.state()
        for _ in range(most - least):
            self.free[start].append(end)
            first = self.state()
            self.free[start].append(first)
            start = self.add(item, first, backwards)
        self.free[start].append(end)
        return end

    def closed(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic automaton: ``moves[state + byte]`` is the next state (a multiple of 256).

    State 0 is the start; ``accepts`` has the mask of rules for every accepting state. ``dead`` is
    the state that no match can follow, if there is one.
    """

    moves: list[int]
    accepts: dict[int, int]
    dead: int | None


def automaton(trees: list[tuple], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """Subset construction, then minimisation by partition refinement.

    ``anywhere`` lets a match begin at every byte, as if any text stood before it.
    """
    nfa, goals = _Nfa(), {}
    start = nfa.state()
    for i, tree in enumerate(trees):
        first = nfa.state()
        nfa.free[start].append(first)
        goals[nfa.add(tree, first, backwards)] = 1 << i
    begin = nfa.closed({start})
    numbers, subsets, rows = {begin: 0}, [begin], []
    for subset in subsets:
        after: list[set[int]] = [set() for _ in range(256)]
        for state in subset:
            if nfa.on[state]:
                chars, goal = nfa.on[state]
                for byte in chars:
                    after[byte].add(goal)
        closed: dict[frozenset, frozenset] = {}
        row = []
        for states in map(frozenset, after):
            if states not in closed:
                closed[states] = nfa.closed(set(states) | ({start} if anywhere else set()))
            target = closed[states]
            if target not in numbers:
                numbers[target] = len(subsets)
                subsets.append(target)
            row.append(numbers[target])
        rows.append(row)
    masks = [sum(mask for goal, mask in goals.items() if goal in subset) for subset in subsets]
    classes, count = masks, 0
    while len(set(classes)) > count:
        count = len(set(classes))
        found: dict[tuple, int] = {}
        classes = [found.setdefault((classes[i], *[classes[x] for x in row]), len(found)) for i, row in enumerate(rows)]
    moves, accepts, dead = [0] * (256 * count), {}, None
    for i, row in enumerate(rows):
        state = classes[i] * 256
        moves[state:state + 256] = [classes[x] * 256 for x in row]
        if masks[i]:
            accepts[state] = masks[i]
    for state in range(0, len(moves), 256):
        if state not in accepts and all(x == state for x in moves[state:state + 256]):
            dead = state
    return Automaton(moves, accepts, dead)


def _longest(machine: Automaton, data: bytes, start: int) -> int:
    """The end of the longest match at ``start``.

    The end of the text counts as a line break, and line breaks at the end of a match are not part
    of it. So a pattern can ask for the end of a line.
    """
    state, end = 0, start
    for at in range(start, len(data)):
        state = machine.moves[state + data[at]]
        if state == machine.dead:
            break
        if state in machine.accepts:
            end = at + 1
    else:
        if machine.moves[state + ord("\n")] in machine.accepts:
            end = len(data)
    while end > start and data[end - 1] in b"\r\n":
        end -= 1
    return end


class Scanner:
    """All rules, compiled once for each Python worker."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        heads = [parse(rule.head, rule.any_case) for rule in rules]
        trees = [("seq", [head, parse(rule.body)]) for head, rule in zip(heads, rules)]
        begins = [tree if rule.min_body else head for tree, head, rule in zip(trees, heads, rules)]
        self.starts = automaton(begins, backwards=True, anywhere=True)
        self.heads = [automaton([head]) for head in heads]
        self.whole = [automaton([tree]) for tree in trees]

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, number of the rule, end) of every secret in ``text``, in order, in code points."""
        data = text.encode("utf-8", "replace")
        moves, accepts, state, hits = self.starts.moves, self.starts.accepts, 0, []
        at = len(data)
        for byte in reversed(data):
            at -= 1
            state = moves[state + byte]
            if state in accepts:
                hits.append((at, accepts[state]))
        found, free = [], [0] * len(self.rules)
        for at, mask in reversed(hits):
            for i, rule in enumerate(self.rules):
                if mask >> i & 1 and at >= free[i]:
                    free[i] = _longest(self.whole[i], data, at)
                    if free[i] - _longest(self.heads[i], data, at) >= rule.min_body:
                        found.append((at, i, free[i]))
        if len(data) == len(text):
            return found
        chars = {0: 0}
        last = 0
        for at in sorted({x for start, _, end in found for x in (start, end)}):
            chars[at] = chars[last] + len(data[last:at].decode("utf-8"))
            last = at
        return [(chars[start], i, chars[end]) for start, i, end in found]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", into: str = "secrets",
                 keep_text: bool = True) -> DataFrame:
    """Add the secrets of every whole text as an array of (kind, start, end) in text order.

    Positions count code points and the end is exclusive. Matches of one rule never overlap; those
    of different rules may, and equal starts follow the order of ``rules``. A null or empty text
    has none. A column already named ``into`` is replaced.
    """
    def compute(texts: pa.Array) -> list:
        scan = scanner(rules).scan
        return [[[{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in scan(x.as_py() or "")]
                 for x in texts]]

    return add_columns(docs, text, T.StructType([T.StructField(into, SPANS)]), compute, keep_text)


def redact(docs: DataFrame, mark: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same documents with every secret in ``text`` replaced by ``mark``; overlapping ones by one mark.

    A null text stays null.
    """
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        kept, at = [], 0
        for start, _, end in scanner(rules).scan(text):
            if start >= at:
                kept += [text[at:start], mark]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    redacted = add_columns(docs, "text", T.StructType([T.StructField("text", T.StringType())]),
                           lambda texts: [[clean(x.as_py()) for x in texts]])
    return redacted.select(*docs.columns)
