"""Token files, sampling towards a target and the filter audit against brute force; extra columns in all operators."""

from __future__ import annotations

import math
import os
import re
import zlib
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roomreel.llm import (
    benchmark_passages, byte_bpe, filter_audit, main_text, near_duplicates, queries, secret_scan, shards,
    target_sampling, token_files, toxicity, url_rules)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made-up texts: empty, odd white space, repeats, symbols, capitals and one very long text.
TEXTS = [None, "", "  a  b \n\n c\t", "it's 12 o'clock\r\n", "x" * 5_000, "Ünï ½ 日本語 <|endoftext|>", "SHOUT $ " * 30, "same words here " * 40,
         " ".join(f"w{i}" for i in range(70)), " ".join(f"w{i}" for i in range(70)), " ".join(f"Wort{i % 900}" for i in range(60_000))]
ROWS = [(i if i != 3 else None, text, [None, "a", "b"][i % 3]) for i, text in enumerate(TEXTS * 3)]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(3)


def test_ranks_of_every_length():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7] * 3, np.uint32)
    for count in range(len(ranks) + 1):
        assert token_files.decode_ranks(*token_files.encode_ranks(ranks[:count]), count).tolist() == ranks[:count].tolist()


def test_token_files_hold_what_the_library_encodes(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1_000)
    token_files.write_tokens(docs, _tokenizer(), f"{scratch}/tokens")
    found = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_str(_tokenizer()), 0
    library.encode_special_tokens = True
    for row, (doc_id, text, _) in zip(found, sorted(ROWS, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_tokens(docs.limit(0), _tokenizer(), f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_library_gets_many_new_words_in_parts():
    class Recorded:
        def __init__(self, library):
            self.library, self.sizes = library, []

        def encode_batch_fast(self, texts, **options):
            self.sizes.append(sum(map(len, texts)))
            return self.library.encode_batch_fast(texts, **options)

    encoder = token_files.LibraryEncoder(_tokenizer())
    encoder.library = recorded = Recorded(encoder.library)
    texts = [" ".join(f"w{i:x}q" for i in range(start, start + 30_000)) for start in (0, 30_000)]
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.words.encode(texts)]
    assert max(recorded.sizes) < 100_000 < sum(map(len, texts))
    assert found == [x.ids for x in recorded.library.encode_batch_fast(texts, add_special_tokens=False)]


def test_texts_encoded_in_parts_keep_their_order(monkeypatch):
    monkeypatch.setattr(token_files, "PART_CHARS", 10)
    encoder = token_files.LibraryEncoder(_tokenizer())
    texts = ["", "one two", "three", "a text longer than a part", "", "x" * 10, "y", "two  spaces\n\nand lines", ""]
    found = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)]
    assert found == [x.ids for x in encoder.library.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode([]) == []


def test_byte_bpe_equals_the_plain_encoder():
    ranks = queries.rank_lines()
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    draw = np.random.default_rng(4)
    texts = [text or "" for text in TEXTS] + ["".join(draw.choice(list("  \n\t\r\x1c　abTs.,!1²é'_日"), 12)) for _ in range(5_000)]
    packed = byte_bpe.Encoder(ranks).encode_texts(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in packed] == [plain.encode_ordinary(text) for text in texts]


def test_target_sampling_equals_brute_force(spark, docs):
    target = ["w1 w2 w3 same words", None, "here 日本語"]
    words = [WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")) for _, text, _ in ROWS]
    source, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for counts, found in [(source, x) for x in words] + [(wanted, WORD.findall(x or "")) for x in target]:
        np.add.at(counts, [zlib.crc32(word.encode()) % 10_000 for word in found], 1)
    gains = [math.floor(1000 * math.log((t + 1) * (source.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in
             zip(source.tolist(), wanted.tolist())]
    expected = {}
    for (doc_id, _, _), found in zip(ROWS, words):
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[zlib.crc32(word.encode()) % 10_000] for word in found)
        expected[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k, x in expected.items() if x[0] >= 20), key=lambda k: (-expected[k][2], k))
    for rank, doc_id in enumerate(able[:len(able) * 40 // 100], 1):
        expected[doc_id][3] = rank
    rows = docs.withColumn("rank", F.lit("extra"))
    found = target_sampling.bucket_gains(target_sampling.bucket_counts(rows),
                                         target_sampling.bucket_counts(spark.createDataFrame([(x,) for x in target], "text string")))
    scored = target_sampling.score_documents(rows, found, 2024, keep_text=False)
    drawn = target_sampling.draw(scored, 40, 20)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == expected
    assert target_sampling.draw(scored.limit(0), 40).count() == 0


def test_cutoff_among_ties(spark):
    scores = [5] * 400 + list(range(100)) + [7] * 300
    rows = spark.createDataFrame([(x,) for x in scores], "score long")
    for count in (1, 93, 94, 392, 393, 394, 795, 800):
        for share in (0.0001, 0.2):
            assert target_sampling.cutoff_score(rows, count, len(scores), share=share) == sorted(scores, reverse=True)[count - 1]


def test_filter_audit_equals_running_every_order(docs, monkeypatch):
    monkeypatch.setattr(filter_audit, "LEAP", 2)
    failures = filter_audit.document_failures(docs).withColumn("mark", F.col("doc_id") % 2 == 0)
    rows, seen = [], {text: min(i for i, x, _ in ROWS if i is not None and (x or "") == text) for text in {x or "" for _, x, _ in ROWS}}
    for doc_id, text, source in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows.append((source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and doc_id > seen[text]}, doc_id is not None and doc_id % 2 == 0))
    expected, totals = {}, {}
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if x[1][name]], [x for x in left if not x[1][name]]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(x[1][name] for x in own) - len(gone),
                    sum(x[1][name] and sum(x[1].values()) == 1 for x in own), sum(x[2] for x in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    found = filter_audit.audit(failures, list("ABCDE"), ["mark"]).collect()
    assert {tuple(r[:3]): tuple(r[3:8]) for r in found} == expected
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.audit(failures.limit(0), list("ABCDE"), ["mark"]).count() == 0


def test_lists_without_others():
    draw = np.random.default_rng(2)
    for size, other in ((0, 5), (5, 0), (3, 4_000), (4_000, 3), (900, 1_000)):
        a, b = (np.sort(draw.choice(5_000, n, replace=False)) for n in (size, other))
        assert filter_audit.without_ids(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))


def test_extra_columns_come_back_unchanged(spark, docs):
    extra = {name: f"kept {name}" for name in ("key", "found", "hit_words", "path_length", "digest", "part", "before", "count", "best")}
    rows = docs.filter("doc_id is not null").withColumns({name: F.lit(value) for name, value in extra.items()})
    pages = rows.withColumns({"url": F.lit("http://a.com/en/"), "html": F.col("text")})
    items = spark.createDataFrame([("i1", "same words here same words here same words here same words")], "item_id string, text string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, url_rules.RULE_SCHEMA)
    results = {
        "encode": byte_bpe.encode(rows, queries.rank_lines()), "toxicity": toxicity.score_toxicity(rows, toxicity.ToxicityModel({}, None)),
        "secrets": secret_scan.find_secrets(rows), "urls": url_rules.judge_urls(pages, rules), "shards": shards.assign_shards(rows, 3),
        "main text": main_text.extract_main_text(pages, into="main"), "passages": benchmark_passages.find_passages(rows, items),
        "duplicates": near_duplicates.keep_one_of_each(rows), "scores": target_sampling.score_documents(rows, np.zeros(10_000, int), 1)}
    for name, result in results.items():
        for row in result.collect():
            assert {x: row[x] for x in extra} == extra, name


def test_pipeline_stages_keep_clean_documents_and_columns(spark, scratch):
    """Made-up documents; one stage after the other gets the same columns, some of them named like the stages' own."""
    path = f"{scratch}/tables"
    rows = [(i, f"document {i} tells of " + " ".join(f"thing{i}x{j}" for j in range(30)), "en", "web", 1) for i in range(20)] + [(20, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("toxicity", F.lit("mine"))
    spark.createDataFrame([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "nothing of this occurs")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns, name
        assert {r.doc_id: r.toxicity for r in kept.collect()} == {i: "mine" for i in range(21)}, name
        assert stage(spark, docs.limit(0), path).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, path).count() == 21
