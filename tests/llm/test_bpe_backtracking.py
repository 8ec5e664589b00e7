"""Backtracking BPE against the tokenizers library."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanpanel.llm import bpe_backtracking as b


@pytest.fixture(scope="module")
def definition() -> str:
    return b.read_definition()


def random_texts(rng: random.Random, n: int) -> list[str]:
    any_character = lambda: chr(rng.choice((rng.randrange(0xD800), rng.randrange(0xE000, 0x110000))))
    makers = [
        lambda: "".join(rng.choice("aab ") for _ in range(rng.randrange(40))),
        lambda: "".join(rng.choice("etaoinshrdlu 'ts.\n") for _ in range(rng.randrange(60))),
        lambda: "".join(chr(rng.randrange(32, 0x3000)) for _ in range(12)),
        lambda: "".join(any_character() for _ in range(8)),
        lambda: "".join(rng.choice([" ", "  ", "\t", "\n", "12", "<|endoftext|>", "<|end", "!", "é", "漢字", "\x1c", "\x85", "\xa0", "₞", "׬"]) for _ in range(12)),
    ]
    return [rng.choice(makers)() for _ in range(n)]


def test_ids_and_texts_are_those_of_the_library(definition, monkeypatch):
    monkeypatch.setattr(b, "MOST_PIECES", 500)
    monkeypatch.setattr(b, "MOST_PAIRS", 500)
    library, own = Tokenizer.from_str(definition), b.Vocabulary(definition)
    for text in ["", "a" * 5000, "ab" * 3000, " " * 3000, "漢" * 2000, *random_texts(random.Random(2), 20000)]:
        want = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert ids.tolist() == want, text
        assert own.decode(ids).decode() == text == library.decode(want, skip_special_tokens=False)


def test_columns(spark, definition):
    rows = [(1, "one two"), (1, "one two"), (2, None), (3, ""), (4, "Ünï <|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", b.encode(F.col("text"), definition))
    got = docs.withColumn("back", b.decode(F.col("ids"), definition)).orderBy("doc_id").collect()
    assert [r.back for r in got] == [t or "" for _, t in rows]
    assert np.frombuffer(got[-1].ids, "<u4")[-1] == 50256
    half = spark.createDataFrame([(bytearray(np.array([b.Vocabulary(definition).encode("漢")[0]], "<u4").tobytes()),), (None,)], "ids binary")
    assert {r.t for r in half.select(b.decode(F.col("ids"), definition).alias("t")).collect()} == {"�", None}
    assert docs.limit(0).withColumn("back", b.decode(F.col("ids"), definition)).count() == 0


def test_digests_of_the_sample(spark, data_dir, definition):
    root, library = f"{data_dir}/sf0.001", Tokenizer.from_str(definition)
    want = {}
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want[r.doc_id] = (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in b.coded_texts(spark, root).collect()} == want
