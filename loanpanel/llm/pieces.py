"""Texts cut into pieces that tokenizers treat one by one.

Byte-level vocabularies split a text by a pattern before they merge bytes.
That pattern always splits before a space that follows a visible character,
so a text can be cut there, and what a piece becomes can be remembered:
most pieces of a corpus are frequent words.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence

#: How the rank files' vocabularies split a text, in the syntax of the regex package.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(f" [{_SPACE}]|[{_SPACE}] |^ | $")
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Pieces remembered by a worker; at about 200 bytes each this bounds its memory.
MOST_REMEMBERED = 200_000


def cut(text: str) -> list[str]:
    """Pieces of a text, in order, that split by `SPLIT_PATTERN` as the text does.

    Every piece but the first starts with the white space before it.
    """
    if _SPACE_RUN.search(text):
        return _PIECE.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]] if first else []


class Remembered(dict):
    """What `work` makes of pieces, worked out once for all that are new to a batch of texts.

    When it is full, it keeps what came up again since it was last full: most
    pieces of a corpus occur once, and those that come again are few.
    """

    def __init__(self, work: Callable[[list[str]], Sequence], most: int = MOST_REMEMBERED):
        super().__init__()
        self._work, self._most, self._again = work, most, set()

    def learn(self, texts: list[Sequence[str]]) -> None:
        here = set().union(*texts)
        new = [p for p in here if p not in self]
        self._again.update(here.difference(new))
        if len(self) + len(new) > self._most:
            keep = self._again if len(self._again) + len(new) <= self._most else here.difference(new)
            kept = {p: self[p] for p in keep}
            self.clear()
            self.update(kept)
            self._again = set()
        self.update(zip(new, self._work(new), strict=True))


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file on the machine that starts the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
