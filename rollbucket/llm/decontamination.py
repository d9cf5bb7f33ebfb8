"""Finding and cutting out passages of benchmark items in training documents.

The items' words form one generalised suffix automaton.  A document's words stream
through it, and the length of the longest match ending at each word tells which words
lie in a passage that some item also has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from rollbucket.llm.tables import saved

# Digits, letters and all beyond ASCII make words, A-Z lower-cased; other bytes separate them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
FOUND = "struct<n_words:bigint,spans:array<struct<first:int,last:int>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """A suffix automaton of several word sequences that knows which items have a window.

    A window is ``window`` consecutive words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: list[tuple[tuple[int, str], ...]] = [()]
        self.shortest = window
        for name, sequence in items:
            last = 0
            for word in sequence:
                last = self._extended(last, self.words.setdefault(word, len(self.words)))
                self.items[last].add(name)
            if 0 < len(sequence) < window:
                self.whole[last] += ((len(sequence), name),)
                self.shortest = min(self.shortest, len(sequence))
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in by_length:
            self.whole[state] += self.whole[self.link[state]]
        for state in reversed(by_length):
            if self.length[self.link[state]] >= window:
                self.items[self.link[state]] |= self.items[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.items.append(set())
        self.whole.append(())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest string and ``word``, parted from longer strings."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        # Whole short items of the parted state stay right, as they are compared by length.
        self.whole[clone], self.whole[target] = self._parted(target, self.length[clone])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _parted(self, state: int, length: int):
        short = tuple(x for x in self.whole[state] if x[0] <= length)
        return short, tuple(x for x in self.whole[state] if x[0] > length)

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, sequence: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items that have those windows."""
        known = np.fromiter(map(self.words.get, sequence, repeat(-1)), np.int32, len(sequence))
        inside = np.concatenate([[0], (known >= 0).view(np.int8), [0]])
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = ends - starts >= self.shortest
        hits, found = np.zeros(len(sequence) + 1, np.int32), set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            self._walk(known[start:end].tolist(), start, hits, found)
        return np.cumsum(hits[:-1]) > 0, found

    def _walk(self, run: list[int], at: int, hits: np.ndarray, found: set[str]) -> None:
        following, link, length, state, matched = self.next, self.link, self.length, 0, 0
        for at, word in enumerate(run, at + 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if matched >= self.window:
                owner = state
                while length[link[owner]] >= self.window:
                    owner = link[owner]
                found |= self.items[owner]
                hits[at - matched] += 1
                hits[at] -= 1
            for size, name in self.whole[state]:
                if size <= matched:
                    found.add(name)
                    hits[at - size] += 1
                    hits[at] -= 1


def _scanner(automaton):
    @arrow_udf(FOUND)
    def scanned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        for texts, before in batches:
            out = []
            for text, earlier in zip(texts, before):
                sequence = words_of(text.as_py())
                hit, items = automaton.value.scan(sequence)
                if earlier.is_valid:
                    earlier = earlier.as_py()
                    items |= set(earlier["items"])
                    for span in earlier["spans"]:
                        hit[span["first"]:span["last"] + 1] = True
                change = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
                spans = [{"first": a, "last": b - 1} for a, b in zip(
                    np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist())]
                out.append({"n_words": len(sequence), "spans": spans, "items": sorted(items)})
            yield pa.array(out, kind)
    return scanned


def with_item_passages(documents: DataFrame, items: DataFrame, window: int = 13, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", found: str = "found",
                       block_words: int = 2_000_000) -> DataFrame:
    """Add the column ``found``: the passages each document shares with benchmark items.

    ``found`` holds ``n_words``, ``spans`` (first and last word of each stretch inside
    occurrences of items' windows) and ``items`` (their ids as sorted distinct strings).
    Null and empty texts have no words.  Items without words have no window; an item with
    a null id is listed as ``null``.  Items are taken in blocks of about ``block_words``
    words, each of which makes one broadcast automaton and one pass over the documents.
    """
    spark = documents.sparkSession
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("id"),
                         F.col(item_text).alias("text"))
    size = named.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (4 * block_words)
    documents = documents.withColumn(found, F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = named.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        automaton = spark.sparkContext.broadcast(
            ItemAutomaton([(r["id"], words_of(r["text"])) for r in part], window))
        documents = documents.withColumn(found, _scanner(automaton)(F.col(text), F.col(found)))
        if block + 1 < blocks:
            documents = saved(documents, "scanned")
    return documents


def hit_words(found: str = "found"):
    """How many words of the document lie in passages of items."""
    return F.aggregate(F.col(found).spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def contaminated(found: str = "found", share: int = 20):
    """Whether at least one word in ``share`` lies in a passage of an item."""
    hits = hit_words(found)
    return (hits > 0) & (share * hits >= F.col(found).n_words)


@arrow_udf(StringType())
def without_passages(texts: pa.Array, found: pa.Array) -> pa.Array:
    """The texts without the stretches that ``found`` names; the rest stays as it was."""
    out = []
    for text, passages in zip(texts.to_pylist(), found.to_pylist()):
        if text and passages and passages["spans"]:
            places = [m.span() for m in _WORD.finditer(text)]
            at, kept = 0, []
            for span in passages["spans"]:
                kept.append(text[at:places[span["first"]][0]])
                at = places[span["last"]][1]
            text = "".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())
