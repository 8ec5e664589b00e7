"""Token ids of whole columns of text under a vocabulary that never joins across white space.

Such a vocabulary encodes a text as its words one after another, and most words
of a corpus come again. Words are found and looked up as numpy arrays, and the
tokenizers library encodes only those that are new.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from loanpanel.llm import words as w

#: What the vocabulary's tokens at the end of a word end with.
WORD_END = "</w>"
#: Words remembered by a worker; at about 30 bytes each this bounds its memory.
MOST_REMEMBERED = 1 << 21
_WORDS_AT_ONCE = 200

# Kinds of bytes. The vocabulary splits letters, digits and marks from each other, and digits one by one.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _LETTER
_KIND[[0x27, 0x3C]] = _OTHER  # an apostrophe may begin an ending such as 's, and < a special token
_ACCENTED = 0xC3  # first byte of the letters from U+00C0 to U+00FF, among which are two signs
_SIGNS = (0x97, 0xB7)


def _split(raw: np.ndarray, offsets: np.ndarray) -> tuple[w.Words, np.ndarray]:
    """Parts of texts that the vocabulary encodes alike wherever they stand, and which of them are words left whole.

    Words of plain and accented Latin letters, digits and marks are cut where
    their kind changes. Any other word is left whole, as normalization may
    join or split its characters. What is cut is also put in lower case.
    """
    kind = _KIND[raw]
    second = np.flatnonzero(raw[:-1] == _ACCENTED) + 1
    second = second[~np.isin(raw[second], _SIGNS)]
    kind[second] = kind[second - 1] = _LETTER
    blank = kind == _SPACE
    word = np.cumsum(np.r_[False, blank[:-1]]) if len(raw) else np.zeros(0, np.int64)
    whole = np.zeros(int(word[-1]) + 1 if len(raw) else 0, bool)
    whole[word[kind == _OTHER]] = True
    kind[whole[word] & ~blank] = _OTHER

    data = np.zeros(len(raw) + 8, np.uint8)
    data[: len(raw)] = raw
    letters = kind == _LETTER
    capital = letters & (raw >= 0x41) & (raw <= 0x5A)
    capital[second] = letters[second] & (raw[second] < 0x9F)
    data[: len(raw)][capital] += 0x20

    begins = np.ones(len(raw), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    begins[offsets[offsets < len(raw)]] = True
    start = np.flatnonzero(begins)
    end = np.r_[start[1:], len(raw)][: len(start)]
    visible = ~blank[start]
    start, end = start[visible], end[visible]
    return w.Words(data, start, end, w.hash_words(data, start, end), np.searchsorted(start, offsets)), kind[start] == _OTHER


def _slices(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of all slices, one slice after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class WordIds:
    """Encodes columns of text by the tokenizer `definition` (JSON), and remembers words."""

    def __init__(self, definition: str, most: int = MOST_REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self._tokenizer, self._most = Tokenizer.from_str(definition), most
        vocabulary = self._tokenizer.get_vocab()
        most_id = max(vocabulary.values())
        self.kind = np.dtype("<u2" if most_id < 1 << 16 else "<u4")
        self._ends = np.zeros(most_id + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._hash, self._start, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, self.kind)

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _together(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these words one after another, and how many each has.

        Many words are encoded as one text and told apart by the tokens that
        end a word. Should those not match, the words are encoded one by one.
        """
        size = end - start
        at = np.r_[0, np.cumsum(size + 1)]
        spaced = np.full(at[-1], 0x20, np.uint8)
        spaced[_slices(at[:-1], size)] = data[_slices(start, size)]
        text = spaced.tobytes()
        cuts = np.r_[np.arange(0, len(size), _WORDS_AT_ONCE), len(size)]
        ids, sizes = [np.zeros(0, self.kind)], [np.zeros(0, np.int64)]
        for row, n in zip(self._library([text[a:b].decode() for a, b in zip(at[cuts[:-1]], at[cuts[1:]], strict=True)]), np.diff(cuts), strict=True):
            ids.append(row)
            sizes.append(np.diff(np.flatnonzero(self._ends[row]) + 1, prepend=0))
            if len(sizes[-1]) != n or sizes[-1].sum() != len(row):
                single = self._library(text.decode().split())
                return np.concatenate(single), np.array([len(s) for s in single])
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, words: w.Words, is_whole: np.ndarray, distinct: np.ndarray, example: np.ndarray) -> None:
        """Encode those of the `distinct` hashes that are not known; `example` has a word for each."""
        new = example[~np.isin(distinct, self._hash, assume_unique=True)]
        if len(self._hash) + len(new) > self._most:
            self._forget()
            new = example
        if not len(new):
            return
        # Words left whole may hold several words of the vocabulary, so they are not encoded together.
        cut, whole = new[~is_whole[new]], new[is_whole[new]]
        ids, size = self._together(words.data, words.start[cut], words.end[cut])
        single = self._library([words.data[a:b].tobytes().decode() for a, b in zip(words.start[whole].tolist(), words.end[whole].tolist(), strict=True)])
        size = np.r_[size, np.array([len(s) for s in single], np.int64)]
        start = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate([self._ids, ids, *single])
        hashes = np.r_[self._hash, words.hash[cut], words.hash[whole]]
        order = np.argsort(hashes)
        self._hash, self._start, self._size = hashes[order], np.r_[self._start, start][order], np.r_[self._size, size][order]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, `end_id` after each, and how many each text has with it."""
        words, is_whole = _split(*w.text_bytes(texts))
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        self._learn(words, is_whole, distinct, example)
        at = np.searchsorted(self._hash, distinct)
        start, size = self._start[at][which], self._size[at][which]
        lengths = w.sum_by_text(size, words.first) + 1
        out = np.empty(lengths.sum(), self.kind)
        ends = np.cumsum(lengths) - 1
        inner = np.ones(len(out), bool)
        inner[ends] = False
        out[ends] = end_id
        out[inner] = self._ids[_slices(start, size)]
        return out, lengths
