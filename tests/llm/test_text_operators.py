"""Corpus operators on texts, each against a plain version on small rows made up for the test."""

from __future__ import annotations

import base64
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from roomreel.llm import benchmark_passages, byte_bpe, license_scan, main_text, queries, secret_scan, toxicity

# Odd texts, made up: none, empty, white space of all kinds, many scripts, long runs, credentials.
TEXTS = [None, "", " ", "a", "it's  a\n\n test \t x", "Ünïcode ½ Ⅳ 日本語 😀 é", " " * 3000 + "x" * 3000, "\x1c \x85 z",
         'token = "deadbeefdeadbeefdeadbeef01"', "é password: hunter22 secret=token:abcdefghij AKIA" + "A1" * 9]
SCHEMA = "doc_id long, text string, secrets string, token_ids string, n_hit string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)], SCHEMA)


def test_tokens_equal_plain_merging_and_decode_back(docs):
    lines = queries.rank_lines()
    plain = tiktoken.Encoding("plain", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
                              mergeable_ranks=byte_bpe.read_ranks(lines), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, lines), lines).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == plain.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_secrets_equal_regular_expressions(docs):
    patterns = {"assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    for row in secret_scan.find_secrets(docs).collect():
        expected = {(kind, m.start(), m.end()) for kind, (pattern, group, least) in patterns.items()
                    for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least}
        assert {tuple(s) for s in row.secrets} == expected
    cleaned = {r.doc_id: r.text for r in secret_scan.redact(docs, "[secret]").collect()}
    assert cleaned[0] is None and cleaned[1] == "" and cleaned[8] == '[secret]"' and "hunter22" not in cleaned[9]


def test_private_keys_are_redacted_whole(spark):
    # Made up for the test: random bytes in the form of a key.
    body = base64.b64encode(random.Random(5).randbytes(600)).decode()
    lines = [body[i:i + 64] for i in range(0, len(body), 64)]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    whole = "\n".join([first, *lines, last])
    texts = {
        f"a\n{whole}\nb. c": "a\n[secret]\nb. c",
        f"{whole}\n{whole}\nb": "[secret]\n[secret]\nb",
        "\r\n".join([first, *fields, *lines, last, "b"]): "[secret]\r\nb",
        '{"key": "' + whole.replace("\n", "\\n") + '\\n"}': '{"key": "[secret]\\n"}',
        " ".join([first, *lines, last, "b"]): "[secret] b",
        "\n".join([first, *lines[:-1], "Plain words follow. So do more."]): "[secret]\nPlain words follow. So do more.",
        "\n".join([first, *fields, *lines, "Plain words."]): "[secret]\nPlain words.",
        f"Keys begin with {first} in a file. They end with {last} there.":
            f"Keys begin with [secret] in a file. They end with {last} there.",
    } | {whole[:n]: "[secret]" for n in range(len(first), len(whole) - len(last), 7)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    cleaned = {r.doc_id: r.text for r in secret_scan.redact(docs, "[secret]").collect()}
    assert [cleaned[i].rstrip("\n") for i in range(len(texts))] == list(texts.values())


def test_passages_are_found_with_their_places(spark, docs):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:15])), (2, "Short one"), (3, None), (None, ""), (1, " ".join(words[:15]))],
                                  "item_id long, text string")
    texts = [" ".join(["x", *words[2:14], "y"]), " ".join(words[:9]), "a SHORT, one!", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for block_bytes in (10_000, 60):
        found = {r.doc_id: r for r in benchmark_passages.find_passages(rows, items, block_bytes=block_bytes).collect()}
        assert [found[i].n_hit for i in range(5)] == [12, 0, 2, 0, 0]
        assert {tuple(m) for m in found[0].matches} == {("1", 2, 1, 12)}
    assert {r.doc_id for r in benchmark_passages.decontaminate(rows, items).collect()} == {1, 3, 4}
    assert benchmark_passages.decontaminate(docs, items.limit(0)).columns == docs.columns


def test_toxicity_is_learned_from_document_labels():
    # Made-up insult in one sentence of each toxic document.
    plain = [f"The {a} sat on the {b}. It was a fine {a}." for a in ("cat", "dog", "cow", "hen") for b in ("mat", "bed", "box") * 5]
    toxic = [text + " You are a grobblefink." for text in plain]
    model = toxicity.fit(plain + toxic, [0] * len(plain) + [1] * len(toxic))
    score, offending = model.score("A bird sang. Such a grobblefink! It rained.")
    assert score > toxicity.THRESHOLD and [s["start"] for s in offending] == [12]
    assert model.score("A bird sang. It rained.")[0] < 0.3 and model.score("")[0] == 0
    assert toxicity.fit([], []).score("grobblefink") == (0.0, [])


def test_held_out_toxicity(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = queries.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in held.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.75 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_licenses(spark):
    texts = ["x y. Licensed under the Apache License, Version 2.0. z", "the license of a version", None, "", "word " * 500 + "Released under the MIT License."]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == {0: ["Apache-2.0"], 1: [], 2: [], 3: [], 4: ["MIT"]}


def test_license_texts_and_bare_notices(spark):
    texts = {
        "Some words. All rights reserved.": ["Proprietary"],
        "Overall rights reserved": [],
        """Copyright (c) 2020, A. All rights reserved.
        # Redistribution and use in source and binary forms, with or without
        # modification, are permitted provided that the following conditions are met:""": ["BSD"],
        """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal""": ["MIT"],
        """The GNU General Public License is a free, copyleft license for
        software and other kinds of works.""": ["GPL-3.0"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in license_scan.find_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
    only_short = license_scan.find_licenses(docs, [("Proprietary", "All rights reserved")])
    assert {r.doc_id for r in only_short.collect() if r.licenses} == {0, 2}


def test_license_versions_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {} Public License, version {}. More words."
    header = ("it under the terms of the GNU {} Public License as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
    texts = {text.format(title, number): [name] for text in (gnu, header) for name, title, number in [
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3.0")]}
    texts |= {"Licensed under the Apache License, Version 2": ["Apache-2.0"], "Licensed under the Apache License, Version 1.1": []}
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    found = {r.doc_id: r.licenses for r in found.collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_main_text(spark):
    page = ("<html><body><nav>menu</nav><div class='post-{n}'><p>One &amp;\n two<p>three <b>fo</b>ur</div>"
            "<div class='comments'><p>me too</p></div><form>mail</form><footer>end</footer></body>")
    rows = [(i, "http://a.b/x", page.replace("{n}", str(i))) for i in range(3)] + [(3, None, None), (4, "x", ""), (5, "http://a.b/y", "<p>cut &lt; off<a hre")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.page_id: r.main_text for r in found.collect()} == {
        **dict.fromkeys(range(3), "One & two three four"), 3: "", 4: "", 5: "cut < off"}
    assert found.where(F.lit(False)).count() == 0


def main_texts(spark, pages):
    rows = [(i, "http://a.b/x", page) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    return [r.main_text for r in found.orderBy("page_id").collect()]


def test_titles_and_rare_layouts_keep_their_text(spark):
    usual = "<body><main><h1>Title</h1><p>Lead</p><div class=story><p>" + "story " * 40 + "</p></div></main><div><a href=x>Terms</a></div>"
    rare = "<body><main><p>Teaser</p></main><div class=long><p>" + "other " * 40 + "</p></div>"
    story, other = ("story " * 40).strip(), ("other " * 40).strip()
    assert main_texts(spark, [usual, usual, rare]) == [f"Title Lead {story}"] * 2 + [f"Teaser {other}"]


def test_wrappers_named_after_boilerplate_keep_their_text(spark):
    names = ["content has-sidebar", "no-sidebar", "with-comments", "ad-free", "widget"]
    pages = [f"<body><div class='{name}'><p>The text of the page</p></div><div class='site-sidebar'>aside</div>" for name in names]
    pages.append("<body><div class=widget><article><p>Text</p></article></div><div class=comments><p>Much more was said</p></div>")
    assert main_texts(spark, pages) == ["The text of the page"] * len(names) + ["Text"]


def test_a_less_than_sign_does_not_end_the_page(spark):
    assert main_texts(spark, ["<p>where a < b holds", "<p>cut off<a hre", "<p>cut off<"]) == ["where a < b holds", "cut off", "cut off"]


def test_deep_pages_and_forms(spark):
    form = "<body><form action=x><div><p>The text of the page</p><input name=a></div></form>"
    sign_up = "<body><main><p>The text of the page</p><form>Sign up</form></main>"
    assert main_texts(spark, [form, sign_up, "<div>" * 100_000 + "deep"]) == ["The text of the page"] * 2 + ["deep"]


@pytest.mark.parametrize("large_hosts", [1, 3, 10_000])
def test_pages_follow_the_path_of_their_host(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(main_text, "LARGE_HOSTS", large_hosts)
    text = "<body><div class={}><p>" + "text " * 90 + "</p></div><div class={}><p>more</p></div>"
    hosts = ["a"] * 6 + ["b"] * 3 + ["c", ""]
    rows = [(i, f"http://{host}/", text.format(host, "x") if i not in (0, 6) else text.format(host, host)) for i, host in enumerate(hosts)]
    rows.append((len(rows), None, "<p>no host"))
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    both = ("text " * 90 + "more").strip()
    assert {r.page_id: r.main_text for r in found.collect()} == {**dict.fromkeys(range(len(hosts)), both), len(hosts): "no host"}
    assert set(found.columns) == {"page_id", "url", "main_text"}


def plain_passages(words, items, window):
    """Hit words and items with a match, by comparing every window with every place."""
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == item[start:start + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(hit), names


def test_passages_of_few_different_words(spark):
    draw = random.Random(5)
    texts = [draw.choices("abc"[:n % 3 + 1], k=draw.randrange(50)) for n in range(60)]
    items = [(str(n), draw.choices("abc"[:n % 3 + 1], k=draw.randrange(12))) for n in range(9)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id int, text string")
    stored = spark.createDataFrame([(name, " ".join(words)) for name, words in items], "item_id string, text string")
    for row in benchmark_passages.find_passages(docs, stored, window=5).collect():
        assert (row.n_hit, {m.item_id for m in row.matches}) == plain_passages(texts[row.doc_id], items, 5)
        for m in row.matches:
            item = dict(items)[m.item_id]
            assert texts[row.doc_id][m.doc_word:m.doc_word + m.n_words] == item[m.item_word:m.item_word + m.n_words]


def test_one_word_repeated_in_a_long_text_and_a_long_item(spark):
    docs = spark.createDataFrame([(0, "ha " * 200_000)], "doc_id int, text string")
    items = spark.createDataFrame([("laugh", "ha " * 5_000)], "item_id string, text string")
    row = benchmark_passages.find_passages(docs, items).first()
    assert row.n_hit == 200_000 and max(m.n_words for m in row.matches) == 5_000 and len(row.matches) < 100
