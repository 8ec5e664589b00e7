"""Splits texts as byte-level tokenizers do, whatever Unicode version their library was built with."""

from __future__ import annotations

from collections.abc import Callable
from unicodedata import category

import regex
from tokenizers.pre_tokenizers import ByteLevel

from loanpanel.llm.pieces import SPLIT_PATTERN


def splitter() -> Callable[[str], list[str]]:
    """A function from a text to the pieces that a tokenizer merges one by one.

    The regex package splits several times faster than the tokenizers library
    hands out pieces. The library splits only texts with characters that
    Python's Unicode tables lack, as packages disagree on whether those are letters.
    """
    pieces = regex.compile(SPLIT_PATTERN).findall
    library = ByteLevel(add_prefix_space=False, use_regex=True)

    def split(text: str) -> list[str]:
        if text.isascii() or all(category(c) != "Cn" for c in set(text)):
            return pieces(text)
        return [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]

    return split
