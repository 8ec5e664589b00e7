"""License scans: text blocks that contain the words of a license notice.

This is an exact set-similarity join between license templates and blocks of
text. Every template's words are ordered by how rare they are in the corpus,
counted over all of it. A block that holds at least the threshold's share of a
template must hold one of the template's rarest words, so only blocks around
such words are looked at, and of those only blocks with enough words left.
A block must also name the license: notices of different licenses often differ
in a word or two. Templates are a short fixed list and travel with the tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w

#: Phrases that name a license by themselves, and its label.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

_GNU = ("gnu general public", "gnu public", "gnu gpl", "gnu license", "the general public license", "the gpl")
_VERSION_2 = ("version 2", "v 2", "v2", "license 2", "apache 2", "mpl 2")
_VERSION_3 = ("version 3", "v 3", "v3", "license 3", "gpl 3", "public 3")

#: Notices and first sentences of common licenses, their labels, and what names the license in them.
#: Licenses borrow each other's wording, so a block must also hold one phrase of each group of names.
TEMPLATES = (
    ("released under the mit license", "mit", (("mit license", "mit licence", "under mit", "under the mit", "and mit", "and the mit", "or mit", "or the mit"),)),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit", (("software and associated", "associated documentation files"),)),
    ("licensed under the apache license version 2 0", "apache-2", (("apache",), _VERSION_2)),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses", "apache-2", (("apache org", "apache license", "at apache"),)),
    ("this work is licensed under the gnu general public license version 3", "gpl-3", (_GNU, _VERSION_3)),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl", (_GNU,)),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd", (("redistribution", "redistributions"), ("binary",))),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2", (("mozilla", "mpl"), _VERSION_2)),
    ("licensed under cc by nc 4 0", "cc-by-nc", (("by nc", "nc by", "sa nc", "nd nc"),)),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by", (("commons attribution", "creative attribution", "cc attribution", "commons by", "cc by"),)),
)
#: Words that make another license of a name they follow, as in Attribution-NonCommercial.
RESTRICTIONS = {"cc-by": ("noncommercial", "non", "nc", "sharealike", "share", "sa", "noderivatives", "noderivs", "no", "nd")}
#: Share of a template's distinct words that a block must contain, in hundredths.
CONTAINED = 80

FOUND = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: array<string>, labels: array<string>, score: double>"
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())]
)


class Template(NamedTuple):
    """Distinct words of a notice, rarest first, how many words the notice has in all, and its names.

    Names are groups of phrases; none of the words `not_before` may follow one.
    """

    label: str
    hashes: np.ndarray
    n_words: int
    names: list[list[np.ndarray]]
    not_before: np.ndarray


def _hashes(text: str) -> np.ndarray:
    return w.find_words(*w.text_bytes(pa.array([text])), w.LETTERS_AND_DIGITS).hash


def word_frequencies(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """How often each word of the templates and phrases stands in the whole corpus, by the word's hash."""
    wanted = np.unique(np.concatenate([_hashes(t) for t, *_ in (*PHRASES, *TEMPLATES)]))

    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in w.pieces_of(batch[0]):
                found = w.find_words(*w.text_bytes(part), w.LETTERS_AND_DIGITS).hash
                at = _place(wanted, found)
                total += np.bincount(at[at >= 0], minlength=len(wanted))
        yield pa.RecordBatch.from_pydict({"word": wanted.view(np.int64), "n": total})

    counts = docs.select(F.col(text)).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(np.int64(r.word).view(np.uint64)): r.n for r in counts.collect()}  # a row for each template word


def _place(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in `ordered`, or -1."""
    low = np.zeros(1 << 16, bool)
    low[ordered & np.uint64(0xFFFF)] = True
    out = np.full(len(values), -1, np.int64)
    maybe = np.flatnonzero(low[values & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(ordered, values[maybe]), len(ordered) - 1)
    hit = ordered[at] == values[maybe]
    out[maybe[hit]] = at[hit]
    return out


def rarest_first(frequency: dict[int, int]) -> list[Template]:
    """The templates with their distinct words in global order: by frequency, then by hash."""
    out = []
    for text, label, names in TEMPLATES:
        hashes = _hashes(text)
        ordered = sorted(set(hashes.tolist()), key=lambda h: (frequency.get(h, 0), h))
        out.append(Template(label, np.array(ordered, np.uint64), len(hashes), [[_hashes(p) for p in group] for group in names], _hashes(" ".join(RESTRICTIONS.get(label, ())))))
    return out


def matching_blocks(words: w.Words, text_of: np.ndarray, template: Template) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a block that contains enough of the template and its names, and the share contained.

    Blocks are as long as two templates and start every template's length, so
    each place where a template can stand is whole in one of them.
    """
    size, step = len(template.hashes), template.n_words
    enough = -(-CONTAINED * size // 100)
    by_hash = np.argsort(template.hashes)
    order = _place(template.hashes[by_hash], words.hash)
    order = np.where(order >= 0, by_hash[order], size)  # places in the template's rarest-first order
    seeds = np.flatnonzero(order <= size - enough)  # prefix filter: one of these must be there
    begin = words.first[text_of[seeds]]
    block = (seeds - begin) // step
    start = np.concatenate([begin + block * step, begin + np.maximum(block - 1, 0) * step])
    text = np.tile(text_of[seeds], 2)
    start, at = np.unique(start, return_index=True)
    text = text[at]
    end = np.minimum(start + 2 * step, words.first[text + 1])
    roomy = end - start >= enough  # length filter
    start, end, text = start[roomy], end[roomy], text[roomy]
    inside = start[:, None] + np.arange(2 * step)
    held = np.where(inside < end[:, None], order[np.minimum(inside, len(order) - 1)], size) if len(start) else np.full((0, 2 * step), size)
    possible = size - held.min(axis=1, initial=size) >= enough  # positional filter: words from the rarest one held to the last
    held, text, start, end = held[possible], text[possible], start[possible], end[possible]
    has = np.zeros((len(held), size + 1), bool)
    np.put_along_axis(has, held, True, axis=1)
    n = has[:, :size].sum(axis=1)
    match = np.flatnonzero(n >= enough)
    match = match[_named(words, text_of, template, start[match], end[match])]
    return text[match], n[match] / size


def _named(words: w.Words, text_of: np.ndarray, template: Template, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which blocks hold a phrase of each group of the template's names."""
    named = np.ones(len(start), bool)
    for group in template.names if len(start) else ():
        held = np.zeros(len(start), bool)
        for phrase in group:
            at = phrase_places(words, text_of, phrase, {})
            after = np.minimum(at + len(phrase), len(words.hash) - 1)
            at = at[~(np.isin(words.hash[after], template.not_before) & (text_of[after] == text_of[at]))]
            held |= np.searchsorted(at, end - len(phrase), "right") > np.searchsorted(at, start)
        named &= held
    return named


def phrase_places(words: w.Words, text_of: np.ndarray, phrase: np.ndarray, frequency: dict[int, int]) -> np.ndarray:
    """First words of all places where the phrase's words follow each other in one text."""
    rarest = min(range(len(phrase)), key=lambda i: frequency.get(int(phrase[i]), 0))
    start = np.flatnonzero(words.hash == phrase[rarest]) - rarest
    start = start[(start >= 0) & (start + len(phrase) <= len(words.hash))]
    for i, h in enumerate(phrase):
        start = start[words.hash[start + i] == h]
    return start[text_of[start] == text_of[start + len(phrase) - 1]]


def scan(text: Column, frequency: dict[int, int]) -> Column:
    """Licenses named in a text column, see `FOUND`. Null and empty texts have no words and no labels.

    `n_base`, `first_word`, `last_word` and `base_labels` are about `PHRASES`;
    `labels` adds those of matching templates. `score` is the largest share of
    a template or phrase that was found, from 0 to 1.
    """
    templates = rarest_first(frequency)
    phrases = [(_hashes(p), label) for p, label in PHRASES]

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for part in w.pieces_of(texts):
            words = w.find_words(*w.text_bytes(part), w.LETTERS_AND_DIGITS)
            text_of = np.repeat(np.arange(len(part)), np.diff(words.first))
            places, labels, base, score = {}, {}, {}, {}
            for phrase, label in phrases:
                for start in phrase_places(words, text_of, phrase, frequency).tolist():
                    t = int(text_of[start])
                    places.setdefault(t, []).append(start - int(words.first[t]))
                    base.setdefault(t, set()).add(label)
                    score[t] = 1.0
            for template in templates:
                for t, share in zip(*(x.tolist() for x in matching_blocks(words, text_of, template)), strict=True):
                    labels.setdefault(t, set()).add(template.label)
                    score[t] = max(score.get(t, 0.0), share)
            for t, n in enumerate(np.diff(words.first).tolist()):
                at, own = places.get(t, []), base.get(t, set())
                rows.append((n, len(at), min(at, default=None), max(at, default=None), sorted(own), sorted(own | labels.get(t, set())), score.get(t, 0.0)))
        names = [f.name for f in _FOUND]
        return pa.array([dict(zip(names, r, strict=True)) for r in rows], _FOUND)

    return found(text)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license phrases, labels and best match."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", scan(F.col("text"), word_frequencies(docs)).alias("f"))
    return found.select(
        "doc_id", "f.n_words", "f.n_base", "f.first_word", "f.last_word",
        F.array_join("f.base_labels", ",").alias("base_labels"), F.array_join("f.labels", ",").alias("labels"), "f.score",
    )
