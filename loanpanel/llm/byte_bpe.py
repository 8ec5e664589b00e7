"""Byte-level BPE: encoding by merge replay over many distinct words at once, and decoding.

A BPE vocabulary ranks its merges. Instead of encoding word after word, all
words that are new to a run of texts are merged together. An index says for
every place which merge its pair of tokens has. All words take their next merge
in one step, after which only the merged places and their neighbours are looked
up again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.offset_table import OffsetTable
from loanpanel.llm.pieces import Remembered, cut, load_ranks
from loanpanel.llm.splitting import splitter

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words of more bytes are merged by `_replay_in_long_words`, as a step for each of their merges would take long.
LONG_WORD = 200

_NO_MERGE = (1 << 31) - 1


class Merges:
    """What every pair of a vocabulary's tokens merges into. A token's id is also the rank of its merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.gap = max(ranks.values()) + 1  # stands between words and merges with nothing
        self.width = self.gap + 1
        self.of_byte = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        self.into = {
            ranks[t[:i]] * self.width + ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.of_bytes = np.full((256, 256), -1, np.int64)
        for a, x in enumerate(self.of_byte.tolist()):
            for b, y in enumerate(self.of_byte.tolist()):
                self.of_bytes[a, b] = self.into.get(x * self.width + y, -1)
        self.of_bytes[self.of_bytes < 0] = _NO_MERGE
        codes = np.fromiter(self.into.keys(), np.int64, len(self.into))
        order = np.argsort(codes)
        self._codes, self._merged = np.r_[codes[order], -1], np.r_[np.fromiter(self.into.values(), np.int64, len(codes))[order], _NO_MERGE]

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, or `_NO_MERGE`."""
        code = left * self.width + right
        at = np.searchsorted(self._codes[:-1], code)
        return np.where(self._codes[at] == code, self._merged[at], _NO_MERGE)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of every word, as merging each word's lowest-ranked pair again and again would give.

    Ids are little-endian unsigned 32-bit integers. `merge` is the index: the
    merge of the pair that begins at each place, where a word's last token has none.
    """
    out = [b""] * len(words)
    long = [i for i, word in enumerate(words) if len(word) > LONG_WORD]
    for i, ids in zip(long, _replay_in_long_words([words[i] for i in long], merges), strict=True):
        out[i] = np.array(ids, "<u4").tobytes()
    word = np.array([i for i, x in enumerate(words) if 0 < len(x) <= LONG_WORD], np.int64)
    data = np.frombuffer(b"".join([words[i] for i in word.tolist()]), np.uint8)
    size = np.fromiter((len(words[i]) for i in word.tolist()), np.int64, len(word))
    token, merge = merges.of_byte[data], np.full(len(data), _NO_MERGE, np.int64)
    merge[:-1] = merges.of_bytes[data[:-1], data[1:]]
    merge[np.cumsum(size) - 1] = _NO_MERGE
    while len(word):
        # The lowest merge of each word, the first of equal ones, with its place in the lower bits.
        lowest = np.minimum.reduceat(merge << 32 | np.arange(len(merge)), np.cumsum(size) - size)
        done = lowest >> 32 == _NO_MERGE
        ended = np.repeat(done, size)
        ids, ends = token[ended].astype("<u4").tobytes(), 4 * np.cumsum(size[done])
        for i, a, b in zip(word[done].tolist(), (ends - 4 * size[done]).tolist(), ends.tolist(), strict=True):
            out[i] = ids[a:b]
        at = lowest[~done] & 0xFFFFFFFF
        at -= np.cumsum(ended)[at]
        token, merge, word, size = token[~ended], merge[~ended], word[~done], size[~done] - 1

        token[at] = merge[at]
        kept = np.ones(len(token), bool)
        kept[at + 1] = False
        token, merge = token[kept], merge[kept]
        at -= np.arange(len(at))  # every word before has lost a place
        end = np.cumsum(size)
        merge[at] = _NO_MERGE
        for left in (at[at + 1 < end], at[at > end - size] - 1):
            merge[left] = merges.of_pairs(token[left], token[left + 1])
    return out


def _replay_in_long_words(words: list[bytes], merges: Merges) -> list[list[int]]:
    """The same for words of any length, in time that hardly grows faster than they do.

    All words lie in one chain of tokens with a gap after each. `places` is the
    index: for each merge, the positions of pairs that it joins. Taking the
    merges in rank order touches those places and their neighbours only. A
    place whose pair has changed since it was noted no longer fits its merge.
    """
    into, width, gap = merges.into, merges.width, merges.gap
    data = np.frombuffer(b"".join(words), np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(data)) + word
    chain = np.full(len(data) + len(words), gap, np.int64)
    chain[at] = merges.of_byte[data]
    token, after, before = chain.tolist(), list(range(1, len(chain) + 1)), list(range(-1, len(chain) - 1))
    token.append(gap)

    rank = np.where(word[1:] == word[:-1], merges.of_bytes[data[:-1], data[1:]], _NO_MERGE) if len(data) else np.zeros(0, np.int64)
    known = np.flatnonzero(rank != _NO_MERGE)
    known = known[np.argsort(rank[known], kind="stable")]
    found, first = np.unique(rank[known], return_index=True)
    places = dict(zip(found.tolist(), (x.tolist() for x in np.split(at[known], first[1:])), strict=False))
    queue = found.tolist()  # ascending, so it is a heap

    while queue:
        merge = heappop(queue)
        todo = places.pop(merge)
        todo.sort()
        held, later = -1, []  # up to `held`, a word has a lower merge to do first
        for i in todo:
            j = after[i]
            if into.get(token[i] * width + token[j]) != merge:
                continue
            if i < held:
                later.append(i)
                continue
            token[i], token[j] = merge, gap
            after[i] = k = after[j]
            if k < len(after):
                before[k] = i
            h = before[i]
            for x, new in ((h, into.get(token[h] * width + merge)), (i, into.get(merge * width + token[k]))):
                if new is None:
                    continue
                if new in places:
                    places[new].append(x)
                else:
                    places[new] = [x]
                    heappush(queue, new)
                if new <= merge:
                    held = k
                    while token[held] != gap:
                        held = after[held]
        if later:
            if merge not in places:
                places[merge] = []
                heappush(queue, merge)
            places[merge] += later

    out, ids, i = [], [], 0
    while i < len(after):
        if token[i] == gap:
            out.append(ids)
            ids = []
        else:
            ids.append(token[i])
        i = after[i]
    return out


class Encoder:
    """Turns texts into token ids by a vocabulary's ranks, and back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        merges, self._split = Merges(ranks), splitter()
        self._token = OffsetTable({i: t for t, i in ranks.items()})
        self._words = Remembered(lambda new: replay_merges([p.encode() for p in new], merges))
        self._pieces = Remembered(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [(p,) if p.isalpha() or (p[0] == " " and p[1:].isalpha()) else self._split(p) for p in pieces]
        self._words.learn(split)
        return [b"".join([self._words[x] for x in parts]) for parts in split]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [cut(t) for t in texts]
        self._pieces.learn(split)
        known = self._pieces
        return [b"".join([known[p] for p in pieces]) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return self._token.joined(np.frombuffer(ids, "<u4"))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of a text column as binary, four little-endian bytes each. A null or empty text has none."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)  # what it remembers goes with the task
        for texts in batches:
            yield pa.array([x for part in w.pieces_of(texts) for x in encoder.encode([t or "" for t in part.to_pylist()])], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an `encode` column stands for; null stays null."""

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = OffsetTable({i: t for t, i in ranks.items()})
        for column in batches:
            yield pa.array([None if x is None else token.joined(np.frombuffer(x, "<u4")) for part in w.pieces_of(column) for x in part.to_pylist()], pa.binary())

    return data(ids)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def with_tokens(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """`docs` and two columns more: `token_ids` (binary, see `encode`) and `n_tokens`.

    Columns of those names that `docs` has already are replaced. Repeated rows
    are encoded alike, and an empty table gives an empty table.
    """
    coded = docs.withColumn("token_ids", encode(F.col(text), load_ranks(rank_file or default_rank_file())))
    return coded.withColumn("n_tokens", F.octet_length("token_ids") / F.lit(4)).withColumn("n_tokens", F.col("n_tokens").cast("long"))


def round_trip(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    ranks = load_ranks(rank_file or default_rank_file())
    fields = "n_tokens", "ids_sha256", "decoded_sha256"

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decimal = Encoder(ranks), OffsetTable({i: b"%d," % i for i in ranks.values()})
        for column in batches:
            rows = []
            for part in w.pieces_of(column):
                for ids in encoder.encode([t or "" for t in part.to_pylist()]):
                    decimals = decimal.joined(np.frombuffer(ids, "<u4"))[:-1]
                    rows.append((len(ids) // 4, sha256(decimals).hexdigest(), sha256(encoder.decode(ids)).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], fields)

    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
