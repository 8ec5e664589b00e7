"""Per-document operators against plain Python versions and library encoders."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanpanel.llm import byte_bpe, decontaminate, licenses, quality, words
from loanpanel.llm.fm_index import FMIndex
from loanpanel.llm.pieces import SPLIT_PATTERN, load_ranks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = st.lists(st.text(st.sampled_from(" \n\t\r  ab'sS1²éñ日!#\x1c\x85"), max_size=40), max_size=6)


def bare(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


@given(TEXTS)
@settings(max_examples=150, deadline=None)
def test_words_are_those_of_a_pattern(texts):
    for inside, pattern in ((words.BLANK_SEPARATED, "[^\x20\x09-\x0d]+"), (words.LETTERS_AND_DIGITS, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")):
        found = words.find_words(*words.text_bytes(pa.array(texts, pa.string())), inside)
        want = [re.findall(pattern, t.translate(LOWER)) for t in texts]
        spans = [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end, strict=True)]
        assert spans == [x for t in want for x in t]
        assert np.diff(found.first).tolist() == [len(t) for t in want]
        by_hash = dict(zip(found.hash.tolist(), spans, strict=True))
        assert len(by_hash) == len(set(spans))


@pytest.fixture(scope="module")
def encoders():
    ranks = load_ranks(byte_bpe.default_rank_file())
    return byte_bpe.Encoder(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None)
def test_merge_replay_encodes_as_the_library(encoders, texts):
    own, library = encoders
    ids = own.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [library.encode_ordinary(t) for t in texts]
    assert [own.decode(x).decode() for x in ids] == texts


@given(texts=st.lists(st.text(max_size=30), max_size=5))
@settings(max_examples=500, deadline=None)
def test_any_characters_are_encoded_as_by_the_library(encoders, texts):
    own, library = encoders
    texts = [*texts, "₞\u05ec", "ab" * 400]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_index_finds_every_place_of_a_phrase():
    rng = np.random.default_rng(0)
    for _ in range(100):
        runs = [rng.integers(1, 4, rng.integers(1, 12)) for _ in range(rng.integers(1, 8))]
        sequence = np.concatenate([np.r_[r, 0] for r in runs])
        index = FMIndex(sequence, np.r_[0, np.cumsum([len(r) + 1 for r in runs])[:-1]], step=3)
        length = rng.integers(1, 5, 20)
        phrases = np.where(np.arange(5) < length[:, None], rng.integers(1, 5, (20, 5)), 0)
        low, high = index.search(phrases, length)
        for phrase, n, a, b in zip(phrases, length, low, high, strict=True):
            want = [k for k in range(len(sequence) - n + 1) if (sequence[k : k + n] == phrase[:n]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def brute_contamination(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    own, hit, found = bare(text), set(), set()
    for item, passage in items:
        ws = bare(passage)
        n = min(13, len(ws))
        for k in range(len(ws) - n + 1) if n else ():
            for at in range(len(own) - n + 1):
                if own[at : at + n] == ws[k : k + n]:
                    hit |= set(range(at, at + n))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [8_000_000, 10])
def test_benchmark_passages_are_found_in_any_number_of_blocks(spark, block_chars):
    long = " ".join(f"w{i}" for i in range(30))
    items = [("a", long), ("b", "one two three"), ("c", None), ("d", "..."), ("e", long), ("é", "Été  à la mer")]
    texts = [None, "", "...", f"x {long} y", " ".join(long.split()[:12]), f"ONE-two\nthree {long[5:60]}", "z " * 3000 + "one two three", "été à la mer été à LA mer"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), block_chars=block_chars)
    rows = found.select("doc_id", "found.n_words", decontaminate.hit_words("found").alias("n_hit"), "found.items").collect()
    assert {r.doc_id: (r[1], r.n_hit, r.items) for r in rows} == {i: brute_contamination(t, items) for i, t in enumerate(texts)}
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 4, 6, 7}


def test_passages_are_cut_out_of_documents_that_stay(spark):
    filler = "é, " * 100
    texts = [f"{filler}One-two, three! {filler}one two three", f"{filler}one two", "one two three", None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([("a", "one two three")], "item_id string, text string"))
    cut = f"{filler}! {filler}"
    assert kept.schema == docs.schema and {tuple(r) for r in kept.collect()} == {(0, cut, len(cut)), (1, texts[1], 7), (3, None, 7)}


def test_passages_are_found_and_cut_in_one_python_step(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([("a", "one two three")], "item_id string, text string"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def brute_quality(text: str | None) -> tuple[int, ...]:
    text = text or ""
    ws = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(ws[i : i + 8]) for i in range(len(ws) - 7))
    inside = {j for i in range(len(ws) - 7) if runs[tuple(ws[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(ws), sum(map(len, ws)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_repetition_measures(spark):
    prose = " ".join(f"word{i}é" for i in range(200))
    texts = [None, "", " \n ", "a b\na b\n\na b ", prose, "one two three four five six seven eight nine " * 9, prose + "\n" + prose, "## | " * 60 + prose, "日 " * 50_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, kept long")
    measured = docs.select("doc_id", quality.measure(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured}
    assert got == {i: brute_quality(t) for i, t in enumerate(texts)}
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and [r.doc_id for r in good.collect()] == [4]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_license_phrases_and_notices(spark):
    filler = " ".join(f"w{i}" for i in range(500))
    texts = [
        None,
        "",
        f"{filler} Released under the\nMIT License. {filler} under the mit license",
        "Licensed under CC-BY-NC 4.0, also under the Apache License, Version 2.0.",
        f"{filler} This work is licensed under the GNU Public License version 3 {filler}",
        "this program is a license to program",
        "the mit campus",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.f for r in docs.select("doc_id", licenses.scan(F.col("text"), licenses.word_frequencies(docs)).alias("f")).collect()}
    for i, text in enumerate(texts):
        ws = bare(text)
        places = [(k, label) for p, label in licenses.PHRASES for k in range(len(ws)) if ws[k : k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word) == (len(ws), len(at), min(at, default=None), max(at, default=None))
        assert found[i].base_labels == sorted({label for _, label in places})
    assert [found[i].labels for i in range(7)] == [[], [], ["mit"], ["apache-2", "cc-by-nc"], ["gpl-3"], [], []]
    assert 0.8 <= found[4].score < 1 and found[2].score == 1 and found[6].score == 0


def test_notices_of_neighbouring_licenses_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License"
    compliance = "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.{}"
    granted = "Permission is hereby granted, free of charge, to any person {} documentation"
    notices = {
        "Released under the BSD license": [],
        "Released under MIT license": ["mit"],
        granted.format("or organization obtaining a copy of the software and accompanying") + " covered by this license": [],
        granted.format("obtaining a copy of this software and associated") + " files": ["mit"],
        "Licensed under the Mozilla Public License, version 2.0": [],
        "Licensed under the Apache License, Version 1.0": [],
        "Licensed under the Apache License 2.0": ["apache-2"],
        compliance.format("mozilla.org/MPL/"): [],
        compliance.format("apache.org/licenses/LICENSE-2.0"): ["apache-2"],
        "This work is licensed under the GNU General Public License version 2": [],
        "This work is licensed under the GNU Lesser General Public License version 3": [],
        "This work is licensed under the GNU GPL license, version 3": ["gpl-3"],
        gnu.format("library", "Lesser General Public"): [],
        gnu.format("program", "Affero General Public"): [],
        gnu.format("program", "General Public"): ["gpl"],
        "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": ["mpl-2"],
        "Licensed under CC BY 4.0": [],
        "Licensed under CC BY-SA 4.0": [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": [],
        "This work is licensed under a Creative Commons Attribution 4.0 International License. Non-commercial use is welcome too": ["cc-by"],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = docs.select("text", licenses.scan(F.col("text"), licenses.word_frequencies(docs)).alias("f")).collect()
    assert {r.text: r.f.labels for r in found} == notices


def test_tokens_are_added_to_any_table(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "a b", "z")], "doc_id long, text string, n_tokens string")
    rows = byte_bpe.with_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 0), (2, 0), (2, 2)]
