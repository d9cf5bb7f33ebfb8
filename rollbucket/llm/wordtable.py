"""Remembering what was worked out for words already seen."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any


class WordTable:
    """Computes a value for each distinct word once, as long as the word keeps turning up.

    Values lie in two generations of about ``most`` words each.  When the newer is full it
    becomes the older, and words not met again until the next change are forgotten, so
    memory is bounded however many distinct words there are.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[tuple[str, Any]]], most: int = 400_000):
        self.compute, self.most = compute, most
        self.new: dict[str, Any] = {}
        self.old: dict[str, Any] = {}

    def knowing(self, texts: list[list[str]]) -> dict[str, Any]:
        """A table with the values of all words of ``texts``."""
        words = set().union(*texts)
        if len(self.new) > self.most:
            self.old, self.new = self.new, {}
        # ``difference`` looks each word up; the other set methods would walk the whole table.
        words = words.difference(self.new)
        unseen = words.difference(self.old)
        again = words - unseen
        self.new.update(zip(again, map(self.old.__getitem__, again)))
        self.new.update(self.compute(list(unseen)))
        return self.new
