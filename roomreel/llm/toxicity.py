"""Toxicity by multiple-instance learning: labels are known for documents, offences lie in sentences.

Every sentence gets a probability from a logistic model over character n-grams of its words. A
document is toxic if any of its sentences is, so its score is the noisy-or of theirs. What a sentence
without any telling n-gram would get is taken off each, so a long harmless text adds up to nothing. Only the
document score is compared with the label when fitting; which sentences offend is learned on the
way, and the fitted model can point them out.

The model is fitted on a bounded sample and is small. Scoring looks at all documents, one by one.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomreel.llm.columns import add_columns

#: Labelled documents of each class that the model is fitted on.
SAMPLE_PER_LABEL = 2_500
#: Most telling n-grams that get a weight.
FEATURES = 5_000
#: Standard deviations by which an n-gram must be more frequent in toxic documents than by chance.
SIGNIFICANT = 4.0
GRAM_SIZES = (5,)
#: A document is rejected from this score on.
THRESHOLD = 0.7
#: A sentence is pointed out from this probability on.
SENTENCE_THRESHOLD = 0.5
#: Of the sentences below this probability only the likeliest counts, however many a long text has.
FAINT = 0.2
REMEMBERED_WORDS = 300_000

SENTENCE_END = re.compile(r"[.!?\n]+")


def grams(word: str) -> set[str]:
    """The character n-grams of a word between marks for its ends; a short word is one gram."""
    marked = f"^{word}$"
    found = {marked[i:i + n] for n in GRAM_SIZES for i in range(len(marked) - n + 1)}
    return found or {marked}


@dataclass
class ToxicityModel:
    """Weights of n-grams and the bias of a sentence; ``None`` as bias means that nothing is toxic."""

    weights: dict[str, float]
    bias: float | None
    words: dict[str, float] = field(default_factory=dict)

    def _word(self, word: str) -> float:
        weight = sum(self.weights.get(gram, 0.0) for gram in grams(word))
        if len(self.words) >= REMEMBERED_WORDS:
            self.words.clear()
        if len(word) < 50:
            self.words[word] = weight
        return weight

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's score and its offending sentences (start, end, probability)."""
        if self.bias is None:
            return 0.0, []
        known, new, total, start, offending = self.words, self._word, 0.0, 0, []
        plain, faint = float(np.logaddexp(0.0, self.bias)), 0.0
        lowered = text.lower()
        # Lower-casing can change the length of a text; positions then come from the text itself.
        source = lowered if len(lowered) == len(text) else text
        while start <= len(source):
            stop = SENTENCE_END.search(source, start)
            end = stop.start() if stop else len(source)
            words = source[start:end].split()
            weight = 0.0
            for word in words if source is lowered else [w.lower() for w in words]:
                known_weight = known.get(word)
                weight += new(word) if known_weight is None else known_weight
            if weight:
                odds = float(np.logaddexp(0.0, self.bias + weight)) - plain
                probability = float(1 - np.exp(-odds))
                if probability < FAINT:
                    faint = max(faint, odds)
                else:
                    total += odds
                if probability >= SENTENCE_THRESHOLD:
                    offending.append({"start": start, "end": end, "probability": probability})
            start = stop.end() if stop else len(source) + 1
        return float(1 - np.exp(-total - faint)), offending


def _sentences(text: str | None) -> Iterator[list[str]]:
    """The lower-case words of each sentence that has any."""
    for part in SENTENCE_END.split((text or "").lower()):
        if words := part.split():
            yield words


def fit(texts: list[str | None], labels: list[int], rounds: int = 300, rate: float = 0.1) -> ToxicityModel:
    """Fit sentence weights to document labels (0 or 1) by gradient ascent on the noisy-or likelihood.

    Only n-grams that toxic documents hold significantly more often get a weight, and no weight is
    negative: nothing in a sentence makes up for an offence in it.
    """
    classes = np.array(labels, bool)
    if not len(classes) or not classes.any():
        return ToxicityModel({}, None)
    counts = (Counter(), Counter())
    for label, text in zip(classes, texts):
        held: set[str] = set()
        for word in {word for part in _sentences(text) for word in part}:
            held |= grams(word)
        counts[int(label)].update(held)
    number: dict[str, int] = {}
    share = classes.mean()
    telling = {gram: (n - (n + counts[0][gram]) * share) / np.sqrt((n + counts[0][gram]) * share * (1 - share) + 0.5)
               for gram, n in counts[1].items() if n >= 3}
    for gram in sorted(telling, key=lambda g: (-telling[g], g))[:FEATURES]:
        if telling[gram] >= SIGNIFICANT:
            number[gram] = len(number)
    del telling, counts
    features: dict[str, tuple[int, ...]] = {}
    rows, columns, owners = array("l"), array("l"), array("l")
    for i, text in enumerate(texts):
        for sentence in _sentences(text):
            for word in sentence:
                found = features.get(word)
                if found is None:
                    found = features[word] = tuple(number[g] for g in grams(word) if g in number)
                for feature in found:
                    rows.append(len(owners))
                    columns.append(feature)
            owners.append(i)
    row, column, doc = (np.array(x, np.int64) for x in (rows, columns, owners))
    values = np.append(np.ones(len(number)), -6.0)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        logits = values[-1] + np.bincount(row, values[column], len(doc))
        gains = np.logaddexp(0.0, logits) - np.logaddexp(0.0, values[-1])
        totals = np.maximum(np.bincount(doc, gains, len(classes)), 1e-6)
        pull = np.where(classes, 1 / np.expm1(np.minimum(totals, 50.0)), -1.0)
        rise = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
        slope, base = pull[doc] * rise, 1 / (1 + np.exp(-values[-1]))
        gradient = np.append(np.bincount(column, slope[row], len(number)), (pull[doc] * (rise - base)).sum()) / len(classes)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        values[:-1] = np.maximum(values[:-1], 0.0)
    return ToxicityModel(dict(zip(number, values[:-1].tolist())), float(values[-1]))


def training_part(doc_id) -> F.Column:
    """Whether labels of this document may be learned from; the others are held out."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) != 1


def fit_from_tables(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on up to ``per_label`` documents of each label, in the order of a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either don't count. Without a toxic
    example the model calls nothing toxic.
    """
    usable = labels.filter(training_part("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = None
    for label in (0, 1):
        part = usable.filter(F.col("toxic") == label).orderBy(*order).limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


SCORED = T.StructType([
    T.StructField("toxicity", T.DoubleType()),
    T.StructField("offending", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("probability", T.DoubleType())]))),
])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the ``offending`` sentences of every whole text.

    A null or empty text scores 0. Columns with the added names are replaced.
    """
    def compute(texts: pa.Array) -> list:
        scores = [model.score(x.as_py() or "") for x in texts]
        return [[x[0] for x in scores], [x[1] for x in scores]]

    return add_columns(docs, text, SCORED, compute, keep_text)
