"""Word-wise encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanpanel.llm.token_files import TOKENIZER_FILE
from loanpanel.llm.word_ids import WordIds

PARTS = [*"abZsSt'12.,_-=<|>½٣ßÀÉ×÷ñİǆ中 \t\n", "́", "̸", "\xa0", "\x1c", "\x85", "<|endoftext|>", "<|ENDOFTEXT|>", "don't", "  "]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


@pytest.mark.parametrize("most", [1 << 21, 50])
def test_ids_are_those_of_the_library(definition, most):
    rng = random.Random(1)
    own, library = WordIds(definition, most), Tokenizer.from_str(definition)
    for _ in range(20):
        texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(500)]
        texts += ["".join(chr(rng.choice([rng.randrange(0x250), rng.randrange(0x300, 0xD800)])) for _ in range(8)) for _ in range(500)]
        ids, lengths = own.encode(pa.array([None, *texts, "word " * 3000]), 1)
        want = [[*e.ids, 1] for e in library.encode_batch(["", *texts, "word " * 3000], add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == want


def test_no_texts(definition):
    ids, lengths = WordIds(definition).encode(pa.array([], pa.string()), 1)
    assert len(ids) == len(lengths) == 0
