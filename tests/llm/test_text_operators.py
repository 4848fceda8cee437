"""The text operators against brute force, round trips and held-out rows."""

import base64
import gzip
import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cartscope.llm import byte_tokens, exact_dedup, host_rules, html_text, license_scan, near_dedup, packing, quality, secret_scan, toxicity
from cartscope.llm.common import few_by_hash
from cartscope.sources.tables import read_table


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_exact_copies(odd_docs, no_docs):
    got = rows(exact_dedup.exact_copies(odd_docs, fan_in=2))
    assert len(got) == odd_docs.count()
    by_text = defaultdict(list)
    for r in got:
        by_text[r["text_sha256"]].append(r)
    assert sorted(len(g) for g in by_text.values()) == [1, 1, 1, 2, 2, 2]
    for group in by_text.values():
        ids = [r["doc_id"] for r in group if r["doc_id"] is not None]
        assert {r["keep_id"] for r in group} == {min(ids, default=None)} and {r["group_size"] for r in group} == {len(group)}
        assert sum(r["kept"] for r in group) == 1
    assert hashlib.sha256(b"").hexdigest() in by_text
    left = exact_dedup.without_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(by_text)
    assert exact_dedup.exact_copies(no_docs).count() == 0


def test_runs_merge_across_batches():
    schema = pa.schema([("run", pa.int64()), ("digest", pa.int64()), ("sha", pa.binary()), ("keep_id", pa.int64()), pa.field("copies", pa.int64(), nullable=False)])
    data = [(0, 1, b"a", 3, 1), (0, 1, b"a", 9, 2), (0, 1, b"b", 4, 1), (0, 7, b"c", 5, 1), (1, 7, b"c", 6, 1)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*data[i : i + 1]), schema)], schema=schema) for i in range(len(data))]
    merged = [tuple(r.values()) for b in exact_dedup.merge_sorted(iter(batches)) for r in b.to_pylist()]
    assert merged == [(0, 1, b"a", 3, 3), (0, 1, b"b", 4, 1), (0, 7, b"c", 5, 1), (1, 7, b"c", 6, 1)]


def test_rule_counts():
    assert host_rules.text_counts("a b c d e f a b c d e\n#x\n#x\n\n") == (13, 15, 2, 1, 10)
    assert host_rules.text_counts("  \x1c ") == (1, 2, 0, 0, 0)
    assert host_rules.text_counts("") == (0, 0, 0, 0, 0)


def test_bad_hosts_take_their_documents_along(spark, odd_docs, no_docs):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    data = [(i, good if i % 10 else bad, "good") for i in range(100)] + [(i, bad if i % 10 else good, "bad") for i in range(100, 200)] + [(200, good, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in rows(host_rules.judge_documents(docs)) if r["kept"]}
    assert kept == {i for i in range(100) if i % 10} | {200}
    assert {r["doc_id"] for r in rows(host_rules.passing_documents(docs))} == kept
    assert host_rules.judge_documents(odd_docs).count() == 9 and host_rules.judge_documents(no_docs).count() == 0


def test_byte_tokens_equal_the_library(odd_docs, no_docs, tokenizer_dir, monkeypatch):
    path = f"{tokenizer_dir}/{byte_tokens.RANK_FILE}"
    whole = byte_tokens.encodings(path)[0]
    monkeypatch.setattr(byte_tokens, "SAFE_LENGTH", 3)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(" \t\n\x1c\x85　 ab1é'!s.漢") for _ in range(rng.randint(0, 20)))
        ids = byte_tokens.encode(text, path)
        assert ids == whole.encode_ordinary(text) and byte_tokens.decode(ids, path) == text.encode()
    text = "a" + " " * 500_000 + "b"  # too much for the library alone
    assert byte_tokens.decode(byte_tokens.encode(text, path), path) == text.encode()
    got = rows(byte_tokens.token_digests(odd_docs, path))
    assert sorted(r["decoded_sha256"] for r in got) == sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_docs.collect())
    assert byte_tokens.token_digests(no_docs, path).count() == 0


def fewest(lengths, size):
    """Fewest sequences, by trying every arrangement."""
    best = [len(lengths)]

    def place(i, fills):
        if len(fills) < best[0]:
            if i == len(lengths):
                best[0] = len(fills)
                return
            for k in {f: k for k, f in enumerate(fills) if f + lengths[i] <= size}.values():
                place(i + 1, [f + lengths[i] * (j == k) for j, f in enumerate(fills)])
            place(i + 1, [*fills, lengths[i]])

    place(0, [])
    return best[0]


def least_sequences(lengths, size):
    """A proven lower bound: long pieces need a sequence each, and what they leave free only helps short ones."""
    best = 0
    for k in range(size // 2 + 1):
        alone = [x for x in lengths if x > size - k]
        long = [x for x in lengths if size // 2 < x <= size - k]
        short = sum(x for x in lengths if k <= x <= size // 2)
        best = max(best, len(alone) + len(long) + max(0, -(-(short - (len(long) * size - sum(long))) // size)))
    return best


def test_plans_against_all_arrangements():
    rng = random.Random(3)
    for _ in range(200):
        size = rng.randint(5, 20)
        lengths = sorted((rng.randint(1, size) for _ in range(rng.randint(1, 8))), reverse=True)
        assert packing.Plan(dict(Counter(lengths)), size).sequences <= fewest(lengths, size) + 1


def test_packing(spark, sf_small, odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/{packing.TOKENIZER_FILE}"
    for docs in (odd_docs, read_table(spark, sf_small, "documents")):
        got, want = rows(packing.pack_documents(docs, path, 256)), Counter()
        for r in docs.collect():
            ids = [*packing.tokenizer(path)[0].encode(r.text or "", add_special_tokens=False).ids, 0]
            for piece, at in enumerate(range(0, len(ids), 256)):
                want[r.doc_id, piece, at, len(ids[at : at + 256]), zlib.crc32(np.array(ids[at : at + 256], "<u4").tobytes())] += 1
        assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
        fills = defaultdict(int)
        for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == fills[r["sequence_id"]]
            fills[r["sequence_id"]] += r["length"]
        assert max(fills.values()) <= 256 and len(fills) <= 1.01 * least_sequences([r["length"] for r in got], 256)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_main_text():
    # A made-up page.
    page = """<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We set cookies on this page to make it better for all readers.</div>
    <article><h1>Fish &amp; chips</h1><p>One <b>short</b>\n line.<p>Tail</article>
    <section id=comments><p>I liked this article very much and so did all of my friends.</p></section><![odd]]><footer>(c)"""
    assert html_text.main_text(page) == "Fish & chips\n\nOne short line.\n\nTail"
    assert html_text.main_text("") == "" and html_text.main_text("<![odd]]>") == ""


def test_head_without_end_tag():
    article = "<article><h1>Fish</h1><p>One short line.</article>"
    for start in ("<body>", "", "<body><header>Shop</header>"):
        page = f"<html><head><meta charset=utf-8><title>x</title><style>p {{}}</style><script>var a;</script>{start}{article}"
        assert html_text.main_text(page) == "Fish\n\nOne short line."


def test_licences():
    text = "Some prose first.\nLicensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance with the License.\nMore prose. All rights reserved."
    assert [name for name, _, _ in license_scan.licences_in(text)] == ["Apache-2.0", "all-rights-reserved"]
    for sentence in license_scan.SENTENCES:
        assert any(mark in sentence for mark in license_scan.MARKS) and license_scan.sentence_ids(sentence)[0][2]
    assert {i for rule in license_scan.RULES for i in rule} == set(license_scan.SENTENCES.values())


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD_2 = """Copyright (c) 2020, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
GPL_3 = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""


def test_whole_licence_texts():
    for text, name in ((MIT, "MIT"), (BSD_2, "BSD-2-Clause"), (BSD_3, "BSD-3-Clause"), (BSD_3.replace("1. ", "(1) ").replace("2. ", "(2) ").replace("3. ", "(3) "), "BSD-3-Clause"), (GPL_3, "GPL-3.0-or-later"), (APACHE, "Apache-2.0")):
        for width in (10_000, 80, 70):
            for mark in ("", " * ", "# ", "// "):
                lines = [line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""]]
                assert [found for found, _, _ in license_scan.licences_in("\n".join(mark + line for line in lines))] == [name]
    assert [found for found, _, _ in license_scan.licences_in("A heading\nLicensed under the MIT License\nand more text")] == ["MIT"]


def test_secrets_through_encodings(spark, odd_docs, no_docs):
    # Credentials made up for this test.
    secret = "password=hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (secret, packed, base64.b64encode(packed.encode()).decode(), secret.replace("=", "%3D"), "".join(f"\\u{ord(c):04x}" for c in secret), secret.encode().hex()):
        base, every = secret_scan.all_spans(f"see {hidden} there")
        assert (4, 4 + len(hidden)) in {(a, b) for a, b, _ in every} and set(base) <= set(every)
        assert secret_scan.redacted(f"see {hidden} there") == f"see {secret_scan.REDACTED} there"
    assert secret_scan.plain_spans("TOKEN: short7c AKIA12 " + "f" * 31) == []
    docs = spark.createDataFrame([(1, f"a {secret}", 9), (2, None, None)], "doc_id long, text string, n_chars long")
    clean = {r["doc_id"]: r for r in rows(secret_scan.without_secrets(docs))}
    assert clean[1]["text"] == f"a {secret_scan.REDACTED}" and clean[1]["n_chars"] == len(clean[1]["text"]) and clean[2]["text"] is None
    assert secret_scan.find_secrets(odd_docs).count() == 9 and secret_scan.find_secrets(no_docs).count() == 0


def test_repeated_encoded_secret():
    hidden = base64.b64encode(b"password=hunter2hunter2").decode()  # made up for this test
    assert secret_scan.redacted(f"a {hidden} b {hidden} c") == f"a {secret_scan.REDACTED} b {secret_scan.REDACTED} c"


def test_layers_that_begin_like_compressed_ones():
    # Credentials made up for this test.
    for secret in ("x-api_key=abcdefgh1234", "x_token=abcdefgh1234", "x^token=abcdefgh1234", "BZh token=abcdefgh1234"):
        for hidden in (secret.encode(), zlib.compress(secret.encode())):
            assert secret_scan.redacted(f"see {base64.b64encode(hidden).decode()} there") == f"see {secret_scan.REDACTED} there"
    assert "abcdefgh1234" not in secret_scan.redacted("see x-api_key%3Dabcdefgh1234 there")


def test_only_the_secret_is_cut_from_escaped_text():
    # Credentials made up for this test.
    note = secret_scan.REDACTED
    for before, secret, after in (
        ('{"a":"x%20y","b":1,', "token%3Dabcdefgh1234", ',"c":[1,2,3]}'.replace(",", "%2C")),
        ("漢字%E6%BC%A2の\\u6f22段落。", "password=hunter2hunter2", "。続き%FFです"),
        ("\\u0041b", "pass\\u0077ord=hunter2%68unter2", "\\u0020end"),
        ("a%20", base64.b64encode(b"token=abcdefgh1234").decode(), "%20b"),
    ):
        assert secret_scan.redacted(before + secret + after) == before + note + after


def test_wrapped_base64():
    # A text and credentials made up for this test.
    rng = random.Random(2)
    text = " ".join(f"word{rng.randint(0, 10**9)}" for _ in range(40)) + " password=hunter2hunter2 " + "and more " * 5
    for data in (text.encode(), gzip.compress(text.encode())):
        for width, line_end in ((64, "\n"), (76, "\r\n  ")):
            encoded = base64.b64encode(data).decode()
            hidden = line_end.join(encoded[i : i + width] for i in range(0, len(encoded), width))
            for after in (" there", "\nthere it ends"):
                assert secret_scan.redacted(f"see\n{hidden}{after}") == f"see\n{secret_scan.REDACTED}{after}"


def held_out_errors(scored, labels, column):
    truth = {r.doc_id: r[column] for r in labels.collect()}
    held = [(r.predicted, truth[r.doc_id]) for r in scored.where("held_out").collect() if r.doc_id in truth]
    return sum(a != b for a, b in held) / len(held)


def test_classifiers_on_held_out_rows(spark, sf_mid, odd_docs, no_docs):
    docs, labels = read_table(spark, sf_mid, "documents"), read_table(spark, sf_mid, "labels")
    assert held_out_errors(quality.score_quality(docs, labels), labels, "quality") < 0.05
    assert held_out_errors(toxicity.score_toxicity(docs, labels), labels, "toxic") < 0.08
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert all(0 <= r["score"] <= 1 for r in rows(score(odd_docs, labels.limit(0))))
        assert score(no_docs, labels).count() == 0


def test_training_rows_are_few(spark):
    labels = spark.range(50_000).withColumnRenamed("id", "doc_id")
    assert few_by_hash(labels, "doc_id", 60_000).count() == 50_000 and few_by_hash(labels.limit(0), "doc_id", 5).count() == 0
    assert 900 < few_by_hash(labels, "doc_id", 1000).count() < 1100


def test_sampling_estimates_weighted_similarity():
    rng = np.random.default_rng(5)
    agree = []
    for _ in range(60):
        a = np.sort(rng.integers(0, 1 << 63, 300, np.uint64))
        b = np.sort(np.concatenate([a[:260], rng.integers(0, 1 << 63, 40, np.uint64)]))
        wa, wb = np.ones(300, np.float32), np.ones(300, np.float32)
        agree.append((near_dedup.samples(a, wa) == near_dedup.samples(b, wb)).mean())
    assert abs(np.mean(agree) - 260 / 340) < 0.05


def test_near_copies(spark, odd_docs, no_docs):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randint(0, 9999)}" for _ in range(n)]
    docs, truth = [], {}
    for group in range(12):
        base = words(400)
        for copy in range(group % 4 + 1):
            changed = list(base)
            changed[rng.randint(0, 399)] = "changed"
            truth[len(docs)] = group
            docs.append((len(docs), " ".join(changed)))
    got = rows(near_dedup.near_copies(spark.createDataFrame(docs, "doc_id long, text string")))
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: min(j for j in truth if truth[j] == g) for i, g in truth.items()}
    assert sum(r["kept"] for r in got) == 12
    left = near_dedup.without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == 5
    assert near_dedup.near_copies(no_docs).count() == 0


def edited(words, changes, rng):
    """``words`` with so many of them replaced, far enough apart to change five shingles each."""
    out = list(words)
    for at in rng.sample(range(0, len(words), 10), changes):
        out[at] = f"new{rng.randint(0, 10**9)}"
    return out


def true_similarity(rarity):
    def of(a, b):
        found = [near_dedup.shingles(text) for text in (a, b)]
        return near_dedup.similarity(*((f[0], near_dedup.weights(*f, rarity)) for f in found))

    return of


def test_barely_similar_pairs_are_found(spark):
    assert (1 - near_dedup.SIMILAR**near_dedup.ROWS) ** near_dedup.BANDS < 0.001
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        base = [f"w{rng.randint(0, 10**6)}" for _ in range(500)]
        texts += [" ".join(base), " ".join(edited(base, rng.randint(8, 11), rng))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    alike = true_similarity(near_dedup.rarities(docs.select("text")))
    want = {i for i in range(0, len(texts), 2) if alike(texts[i], texts[i + 1]) >= near_dedup.SIMILAR}
    classes = {r["doc_id"]: r["class_id"] for r in rows(near_dedup.near_copies(docs))}
    found = {i for i in range(0, len(texts), 2) if classes[i] == classes[i + 1]}
    assert len(want) > 200 and found <= want and len(want - found) <= 1


def test_successive_edits_stay_together(spark):
    rng = random.Random(13)
    texts = []
    for _ in range(150):
        first = [f"w{rng.randint(0, 10**6)}" for _ in range(500)]
        second = edited(first, 8, rng)
        texts += [" ".join(version) for version in (first, second, edited(second, 8, rng))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    alike = true_similarity(near_dedup.rarities(docs.select("text")))
    classes = {r["doc_id"]: r["class_id"] for r in rows(near_dedup.near_copies(docs))}
    chains = [i for i in range(0, len(texts), 3) if alike(texts[i], texts[i + 1]) >= near_dedup.SIMILAR <= alike(texts[i + 1], texts[i + 2])]
    assert len(chains) > 100 and sum(alike(texts[i], texts[i + 2]) < near_dedup.SIMILAR for i in chains) > 100
    assert sum(len({classes[i], classes[i + 1], classes[i + 2]}) > 1 for i in chains) == 0


def test_crowd_of_edited_copies(spark):
    """Many versions of one text, most of them too far from each other, are compared with few others and still found."""
    rng = random.Random(17)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(300)]
    texts = [" ".join(edited(base, min(29, int(rng.expovariate(0.12))), rng)) for _ in range(250)]
    branch = edited(base, 20, rng)  # a version of its own, with copies that are only like each other
    texts += [" ".join(edited(branch, rng.randint(0, 2), rng)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_dedup.rarities(docs.select("text"))
    found = [near_dedup.shingles(text) for text in texts]
    weighted = [(f[0], near_dedup.weights(*f, rarity)) for f in found]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_dedup.similarity(weighted[i], weighted[j]) >= near_dedup.SIMILAR:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r["doc_id"]: r["class_id"] for r in rows(near_dedup.near_copies(docs))}
    linked = sum(i != g for i, g in enumerate(group))
    assert linked > 100 and sum(i != c for i, c in got.items()) >= 0.95 * linked
    assert all(group[i] == group[c] for i, c in got.items())


def test_documents_of_one_pivot_are_shared_out(spark):
    """No task gathers all documents compared with one pivot, and each is still compared with it once."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base)] + [" ".join(edited(base, i % 4, rng)) + f" {i}" for i in range(300)]
    keys = [near_dedup.text_key(text) for text in texts]
    known = spark.createDataFrame([(key, 300, text) for key, text in zip(keys, texts)], "node binary, meets long, text string")
    pairs = spark.createDataFrame([(key, keys[0], True, 301) for key in keys[1:]], "node binary, pivot binary, crowded boolean, n long")
    rarity = near_dedup.rarities(known.select("text"))
    compared = near_dedup.compared_with_pivot(pairs, known, rarity)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(pivot#\d+, part#", plan) and not re.search(r"hashpartitioning\(pivot#\d+, \d", plan)
    found = [near_dedup.shingles(text) for text in texts]
    weighted = [(f[0], near_dedup.weights(*f, rarity)) for f in found]
    want = {key: near_dedup.similarity(weighted[0], w) >= near_dedup.SIMILAR for key, w in zip(keys[1:], weighted[1:])}
    got = rows(compared)
    assert len(got) == 300 and {bytes(r["node"]): r["linked"] for r in got} == want and len(set(want.values())) == 2


def test_pipeline(spark, sf_small, tokenizer_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, sf_small)
    ids = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert 100 < len(ids) < read_table(spark, sf_small, "documents").count()
