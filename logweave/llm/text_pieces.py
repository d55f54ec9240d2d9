"""Texts as numbered pieces that tokenizers treat on their own.

Every tokenizer used here starts a new token at a single space between other
characters, so a text can be cut there and each different piece be encoded only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

BETWEEN = re.compile(r"(?<=\S)(?= \S)")


class Numbers(dict[str, int]):
    """Gives each new piece the next number."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


def numbered(texts: Iterable[str], between: re.Pattern[str] = BETWEEN) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different pieces of some texts, the piece numbers of all texts, and where each text's numbers end."""
    numbers = Numbers()
    found = [np.fromiter(map(numbers.__getitem__, between.split(t)), np.int32) if t else np.empty(0, np.int32)
             for t in texts]
    return list(numbers), np.concatenate([np.empty(0, np.int32), *found]), np.cumsum([0, *map(len, found)])
