"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seismolake.llm import class_model, jobs, licences, line_quality, mixing, packing, secrets, shingle_join, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_key string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, shared passages, odd rows. The last column's name clashes with an internal one."""
    rnd = random.Random(5)
    vocabulary = [a + b for a in ("ba", "ko", "Mi", "tu", "re", "é") for b in ("n", "la", "sto", "rim", "?", "x1")]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(30))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "a b c d e", "a b c d e f", "x " * 300]
    for _ in range(12):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([8, 40, 90, 400]))]
        for edits in (0, 0, 1, 2, 6, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.randrange(10**6)}"
            texts.append(" ".join(copy[:20]) + "\n" + " ".join(copy[20:]))
        texts.append(" ".join(words[:10]) + "\n" + passage)
    sources = ["a", "b", None, "Z", "é"]
    out = [(i, t, None, rnd.choice(sources), len(t or ""), "x") for i, t in enumerate(texts)]
    return [*out, out[12], (None, "no id here at all", "en", "a", 17, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        words = WORD.findall(lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and label[a] < label[b] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
                elif sets[a] and sets[b] and label[a] > label[b] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    expected = sorted([(i, len(sets[i]), label[i]) for i, *_ in rows if i is not None])
    found = shingle_join.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in found if r.doc_id is not None) == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert len(set(label.values())) < len(label) - 20
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*(i for i in label if label[i] == i), None])
    twice = shingle_join.keep_one_of_each(docs.union(docs))
    assert Counter(r.doc_id for r in twice.collect()) == Counter(r.doc_id for r in kept.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shingle_join.near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert line_quality.judge(none).count() == 0
    assert packing.pack(none).count() == 0
    assert licences.scan(none).count() == 0
    assert secrets.redact(none).count() == 0
    assert class_model.score_held_out(none, F.lit(True)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(none, toxicity.train(none, labels, F.lit(True))).count() == 0


def test_mix_reaches_targets_and_repeats_whole_documents(spark):
    rows = [(i, "w " * (i % 7 + 1), None, s, 1, None) for s, n in (("a", 4000), ("b", 500), (None, 500)) for i in range(n)]
    docs = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], SCHEMA)
    got = mixing.copies(docs, weights=(5, 2, 1), share=1.5, max_repeats=2)
    sums = got.groupBy("source").agg(F.max("_source_size").alias("s"), F.max("_target").alias("t"), F.sum(F.col("_size") * F.col("_copies")).alias("n"))
    by = {r.source: r for r in sums.collect()}
    total = sum(r.s for r in by.values())
    assert math.isclose(sum(r.t for r in by.values()), 1.5 * total)
    assert math.isclose(by["b"].t, 2 * by["b"].s) and by["a"].t < 2 * by["a"].s
    assert all(abs(r.n - r.t) < 0.05 * r.t for r in by.values())
    assert mixing.mix(docs).count() == got.agg(F.sum("_copies")).first()[0]


def test_text_measures_match_counting(docs, rows):
    def measures(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    found = docs.select("text", line_quality.text_measures(F.col("text")).alias("m")).collect()
    assert all(tuple(r.m) == measures(r.text) for r in found)


def test_lines_shared_within_a_host_deplete_documents(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(12)]
    menu = " ".join(f"Menu{k}" for k in range(100))
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{own[i]}", None, "a", 0, None) for i in range(6)]
    rows += [(i, own[i], None, "a", 0, None) for i in range(6, 12)] + [(20, f"{menu}\n{own[0]}", None, "b", 0, None)]
    kept = {r.doc_id: r.kept for r in line_quality.judge(spark.createDataFrame(rows, SCHEMA), max_documents=5).collect()}
    assert kept == {**{i: i >= 6 for i in range(12)}, 20: True}


def test_secrets_match_regular_expressions(spark):
    """The credentials below are made up for the test."""
    patterns = [
        ("assign", re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 6),
        ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
        ("hex", re.compile(r"([0-9a-f]+)"), 24),
    ]
    rnd = random.Random(3)
    parts = ["password", "Secret", "api_key", "=", ":", " ", '"', "deadbeef", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", "\n", "é", "ab"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(3000)]
    rows = secrets.scan(spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")).collect()
    for r in rows:
        text = texts[r.doc_id] if r.doc_id >= 0 else ""
        expected = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns) for m in p.finditer(text) if len(m[1]) >= least]
        assert [(s.start, s.kind, s.end) for s in r.spans] == [(a, patterns[k][0], b) for a, k, b in sorted(expected)]
    github = "ghp_" + "a1B2" * 9
    one = spark.createDataFrame([(1, f"see {github}.", 45)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in secrets.redact(one).collect()] == [(1, "see [github].", 13)]


def test_private_keys_go_with_their_header():
    """The keys below are made up for the test."""
    lines = ["MIIE" + "aB3+/x" * 10] * 3 + ["Zz09aQ=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123ABCD", ""]

    def redacted(text):
        return secrets._redacted(text.encode(), secrets.find(text.encode()), secrets.RULES)

    for mark in ("\n", "\r\n", "\n    ", "\n> ", "\\n", " "):
        for body in (lines, fields + lines if mark != " " else lines):
            whole = mark.join([begin, *body, end])
            assert redacted(f"é before {whole} after\n{whole}\nend") == "é before [private_key] after\n[private_key]\nend"
    assert redacted("\n".join([begin, *lines, "These words stay.", "So", "do these."])) == "[private_key]\nThese words stay.\nSo\ndo these."
    assert redacted("\n".join([begin, *lines])) == "[private_key]"
    assert redacted("\n".join([begin, *lines[:2], begin, *lines, end])) == "[private_key]\n[private_key]"
    assert redacted(f"A file with {begin} in it. More text.") == "A file with [private_key] in it. More text."


def test_packing_keeps_every_text(docs, rows):
    found = packing.pack(docs, lengths=(16, 64)).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    assert all(r.n_words == sum(p.n_words for p in r.pieces) <= r.length for r in found)
    assert all(r.length == 16 or r.n_words > 16 for r in found)
    pieces = sorted((p.doc_id, p.part, p.text) for r in found for p in r.pieces if p.doc_id not in (None, 12))
    for i, text, *_ in rows:
        if i not in (None, 12):  # document 12 is there twice
            assert "".join(t for d, _, t in pieces if d == i) == (text or "")


def test_licences_under_other_spellings(spark):
    mit = "The MIT Licence\n\nCopyright (c) 2020 Someone\n\n" + licences.TEXTS["MIT"].lower().replace(",", " , ").replace("\n", "  ")
    texts = [mit, "Intro.\nThis work is licensed under the GNU General Public Licence, version 3.\nEnd", "licensed", None, mit + " not"]
    # The body of the first text is one line, which is the licence without its title.
    rows = licences.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.licence, r.notices) for r in rows] == [("MIT", ["MIT"]), (None, ["GPL-3.0"]), (None, []), (None, []), (None, [])]


def test_licences_under_any_copyright_lines(spark):
    """Holders are made up for the test."""
    heads = ["Copyright (c) Someone, Inc. and its affiliates.", "Copyright (c) 2018, Someone\nAll rights reserved.", "Copyright The Some Authors. All rights reserved."]
    heads += ["© Someone", "# Copyright: Someone\n# All Rights Reserved"]
    wrapped = {k: re.sub(r"\s+(?=copyright)", "\n", " ".join(t.split()), flags=re.I) for k, t in licences.TEXTS.items()}
    texts = [(k, f"{head}\n\n{t}") for k, t in [*licences.TEXTS.items(), *wrapped.items()] for head in heads]
    rows = licences.scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(rows) == len(texts) and all(r.licence == r.doc_id for r in rows)


def test_long_licence_texts_and_headers(spark):
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this machine")
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    texts = [(name, (folder / file).read_text()) for file, name in files.items()]
    texts += [(name, text.partition("END OF TERMS AND CONDITIONS")[0].upper()) for name, text in texts if "END OF TERMS" in text]
    rows = licences.scan(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert len(rows) == len(texts) and all(r.licence == r.doc_id for r in rows)
    header = '# Copyright 2020 Someone\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    assert licences.scan(spark.createDataFrame([(1, header)], "doc_id long, text string")).first().notices == ["Apache-2.0"]


def test_class_scores_beat_word_frequencies_on_held_out_texts(spark, sf001):
    rows = jobs.language_scores(spark, sf001).collect()
    texts = {r.doc_id: WORD.findall(lower(r.text)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts: Counter = Counter()
    for i, words in texts.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update([*words, None])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        words = [*texts[r.doc_id], None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_toxicity_on_held_out_texts(spark, data_root):
    data = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data}/labels.parquet").collect()}
    rows = [r for r in jobs.toxicity_scores(spark, data).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    assert hits >= 0.95 * sum(r.predicted for r in rows)
    assert hits >= 0.7 * sum(labels[r.doc_id] for r in rows)


def test_secret_job_digests_base_spans(spark, data_root):
    rows = jobs.secret_spans(spark, f"{data_root}/sf0.001").collect()
    assert all(r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest() for r in rows if "github" not in r.spans)
