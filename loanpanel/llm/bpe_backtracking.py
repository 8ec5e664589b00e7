"""Byte-level BPE by backtracking over the longest tokens.

A row of tokens is what the merges of a vocabulary make of a text exactly if
every two neighbours are compatible, that is, if no merge would have joined
something across their border first. So a word can be encoded from left to
right: take the longest token that starts here and is compatible with the one
before it, and go back where none is. A place that once led nowhere is not
tried again, which keeps the time linear.

An Aho-Corasick automaton finds the longest token for every place of a word in
one pass. Decoding copies bytes from one table by the tokens' offsets in it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.offset_table import OffsetTable
from loanpanel.llm.pieces import cut
from loanpanel.llm.splitting import splitter

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Pieces of text remembered with their ids, and as many older ones; and pairs with whether they are compatible, forgotten when full.
MOST_PIECES, MOST_PAIRS = 250_000, 250_000
#: Longer pieces are encoded each time.
LONGEST_REMEMBERED = 40

_NO_TOKEN = -1
_NEVER = 1 << 62


def byte_of_letter() -> dict[int, int]:
    """The byte that each character of a token's text stands for: printable ones for themselves, the next 68 for all others."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {256 + i: b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary in the tokenizers library's format; `definition` is the file's text.

    Tokens are held as strings with a character for each byte.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("not a plain byte-level vocabulary")
        letters = byte_of_letter()
        token = {t.translate(letters): i for t, i in model["vocab"].items()}
        ids = range(max(token.values()) + 1)
        of_id = {i: t for t, i in token.items()}
        self._size = [len(of_id.get(i, "")) for i in ids]
        self._halves, self._rank, self._merge = {}, dict.fromkeys(token.values(), _NO_TOKEN), {}
        for rank, (a, b) in enumerate(model["merges"]):
            left, right = a.translate(letters), b.translate(letters)
            pair, made = (token[left], token[right]), token[left + right]
            if made in self._halves:
                raise ValueError("a token has two merges")
            self._halves[made], self._rank[made], self._merge[pair] = pair, rank, rank
        self._longest = Automaton()
        self._shorter = [_NO_TOKEN for _ in ids]
        for t, i in token.items():
            self._longest.add_word(t, i)
            self._shorter[i] = next((token[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in token), _NO_TOKEN)
        self._longest.make_automaton()

        self._added = {a["content"]: np.array([a["id"]], "<u4").tobytes() for a in added}
        self._find_added = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")") if added else None
        as_bytes = {i: t.encode("latin-1") for t, i in token.items()}
        for a in added:
            known = all(ord(c) in letters for c in a["content"])
            as_bytes[a["id"]] = a["content"].translate(letters).encode("latin-1") if known else a["content"].encode()
        self._bytes = OffsetTable(as_bytes)
        self._split = splitter()
        self._pairs: dict[int, bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the merges leave `a` and `b` next to each other.

        Undoing both tokens' merges, latest first, shows every pair that ever
        met at their border. If such a pair has a merge that comes before the
        next one on either side, it would have been joined.
        """
        rank, merge, halves = self._rank, self._merge, self._halves
        next_a = next_b = _NEVER
        while True:
            joined = merge.get((a, b), _NEVER)
            if joined < next_a and joined <= next_b and joined != _NEVER:  # of equal merges, the one on the left comes first
                return False
            if rank[a] > rank[b]:
                next_a, a = rank[a], halves[a][1]
            elif rank[b] >= 0:
                next_b, b = rank[b], halves[b][0]
            else:
                return True

    def _fits(self, a: int, b: int) -> bool:
        """Work out whether a pair is compatible, and remember it."""
        if len(self._pairs) >= MOST_PAIRS:
            self._pairs.clear()
        fits = self._pairs[a << 32 | b] = self._compatible(a, b)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word given as one character for each byte."""
        size, known = self._size, self._pairs.get
        longest = [_NO_TOKEN] * (len(word) + 1)
        for end, token in self._longest.iter(word):
            longest[end + 1 - size[token]] = token  # the last match that starts at a place is its longest
        ids, at, length, dead = [], 0, len(word), None
        token = longest[0]
        while at < length:
            if token == _NO_TOKEN:
                dead = dead or set()
                dead.add(at)
                token = ids.pop()
                at -= size[token]
            else:
                end = at + size[token]
                if dead is None or end not in dead:
                    fits = known(ids[-1] << 32 | token) if ids else True
                    if fits or (fits is None and self._fits(ids[-1], token)):
                        ids.append(token)
                        at, token = end, longest[end]
                        continue
            token = self._shorter[token]
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text that is not in recent memory: a word with the punctuation after it, or a part of one."""
        ids = self._older.get(piece)
        if ids is None:
            parts = (piece,) if piece.isalpha() or (piece[0] == " " and piece[1:].isalpha()) else self._split(piece)
            if len(parts) > 1:
                ids = b"".join([self._pieces.get(x) or self._encode_piece(x) for x in parts])
            else:
                ids = array("I", self.encode_word(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self._pieces) >= MOST_PIECES:
                self._pieces, self._older = {}, self._pieces
            self._pieces[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        return b"".join([self._pieces.get(x) or self._encode_piece(x) for x in cut(text)])

    def encode(self, text: str) -> np.ndarray:
        """A text's ids. Added tokens that stand in the text are one id each."""
        if self._find_added is None or not self._find_added.search(text):
            return np.frombuffer(self._encode_plain(text), "<u4")
        parts = self._find_added.split(text)
        return np.frombuffer(b"".join(self._added[x] if i % 2 else self._encode_plain(x) for i, x in enumerate(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return self._bytes.joined(ids)


def read_definition(path: str | None = None) -> str:
    """A vocabulary file from the machine that starts the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, definition: str) -> Column:
    """Ids of a text column as binary, four little-endian bytes each. A null or empty text has none."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)  # what it remembers goes with the task
        for texts in batches:
            yield pa.array([vocabulary.encode(t or "").tobytes() for part in w.pieces_of(texts) for t in part.to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of an `encode` column; null stays null, and bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        for column in batches:
            coded = (None if x is None else np.frombuffer(x, "<u4") for part in w.pieces_of(column) for x in part.to_pylist())
            yield pa.array([None if x is None else vocabulary.decode(x).decode("utf-8", "replace") for x in coded], pa.string())

    return texts(ids)


def coded_texts(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    definition = read_definition(tokenizer_file)
    fields = "n_tokens", "ids_sha256", "decoded_sha256"

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        decimal = OffsetTable({i: b"%d," % i for i in range(len(vocabulary._bytes.size))})
        for column in batches:
            rows = []
            for text in (t or "" for part in w.pieces_of(column) for t in part.to_pylist()):
                ids = vocabulary.encode(text)
                decoded = vocabulary.decode(ids).decode("utf-8", "replace").encode()
                rows.append((len(ids), sha256(decimal.joined(ids)[:-1]).hexdigest(), sha256(decoded).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], fields)

    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
