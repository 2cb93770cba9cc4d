"""Corpus operators on whole tables, against brute force on small tables made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from roomreel.llm import code_index, near_duplicates, shards, url_rules


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    random.seed(5)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two", "ONE two", " ".join(base)]
    for _ in range(60):  # copies with a few words changed, linked with the base and partly with each other
        words = list(base)
        for at in random.sample(range(60), random.choice([1, 1, 2, 3])):
            words[at] = f"x{random.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(base), " ".join(random.choices(base, k=50))]
    sets = [set(near_duplicates.shingles((t or "").encode()).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    expected[i] = min(expected[i], expected[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for chunk in (2_000, 10):  # the second divides the group of copies
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
        assert [found[i] for i in range(len(texts))] == expected
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    # A third of all rows have the same text; one text is missing.
    rows = [(i, "same text" if i % 3 == 0 else None if i == 1 else "t" * (i % 50)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = shards.assign_shards(docs, 8).toPandas()
    assert len(placed) == 3000
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 0.03 * sizes.mean()
    assert all(sorted(x) == list(range(len(x))) for _, x in placed.groupby("shard").slot)
    assert shards.assign_shards(docs.limit(0), 8).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "http://example.com", "http://b.com/", "http://c.net/es/#a",
            "http://notexample.com/en/1", "nothing", None, "http://c.net/de/"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(url_rules.PAGE_RULES, url_rules.RULE_SCHEMA))
    assert {r.url: (r.rule, r.verdict) for r in found.collect()} == dict(zip(urls, [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, "allow"), ("com/", "allow"), ("net/es/", "block"),
        ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]))


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 24))
    vectors[100:300] = vectors[0]  # a third are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = code_index.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0)).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query, group in found.groupby("query_id"):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        best = np.lexsort((np.arange(600), -cosines))[:5]
        hits, total = hits + len(set(best) & set(group.vec_id)), total + 5
    assert total == 60 and hits >= 0.9 * total
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [0, 101, 102, 103, 104]
    assert code_index.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_isolated_vectors_have_all_their_neighbours(spark):
    random_numbers = np.random.default_rng(4)
    centres = random_numbers.normal(size=(20, 64))
    vectors = np.repeat(centres, 50, axis=0) + random_numbers.normal(scale=0.001, size=(1000, 64))
    vectors = np.vstack([vectors, random_numbers.normal(size=(4, 64))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = code_index.nearest_neighbours(table, table.where("vec_id >= 990")).toPandas()
    assert found.groupby("query_id")["rank"].apply(sorted).to_dict() == {i: [1, 2, 3, 4, 5] for i in range(990, 1004)}
    assert not found.duplicated(["query_id", "vec_id"]).any()
    few = table.where("vec_id >= 1000")
    assert code_index.nearest_neighbours(few, few).count() == 12


def test_repeated_vectors_count_once(spark):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=24).tolist()) for i in range(300)]
    vectors = spark.createDataFrame(rows + rows[:150] + rows[:20], "vec_id long, embedding array<double>").repartition(3)
    found = code_index.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5).toPandas()
    assert len(found) == 6 * 5 and not found.duplicated(["query_id", "vec_id"]).any()
    assert (found.groupby("query_id")["rank"].max() == 5).all() and (found.query_id != found.vec_id).all()
