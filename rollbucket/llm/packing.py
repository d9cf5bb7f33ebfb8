"""Packing documents, in their order, into token sequences of fixed length.

Cuts fall at ends of documents or sentences.  Dynamic programming finds the cuts with
the least padding plus truncation penalties; since padding grows evenly with a window's
length, the best start of each window is the front of a monotone queue.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbucket.llm.wordtable import WordTable

# A word of one token that parts the words in a list given to the tokenizer.
_MARK = "£".encode()
_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
PIECES = ("start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


class WordIds:
    """Token ids of white-space separated words, as bytes of little-endian 32-bit numbers.

    For tokenizers that lower-case, drop white space and part letters from punctuation.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        [self.mark] = self._ids(_MARK).tolist()
        self.sign = {sign: self._ids(sign).tobytes() for sign in (b".", b",")}
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.table = WordTable(self._split, 800_000)

    def _ids(self, text: bytes) -> np.ndarray:
        [found] = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _split(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of new words.  A stop or comma after a letter is a token of its own."""
        known = {}
        bare = {w: w[:-1] for w in words if w[-1:] in self.sign and w[-2:-1].isalpha()}
        for some in (bare.values(), words):
            known.update(self._encoded([w for w in some if w not in known and w not in bare
                                        and w not in self.table.new]))
        for word, stem in bare.items():
            known[word] = (known.get(stem) or self.table.new[stem]) + self.sign[word[-1:]]
        return known.items()

    def _encoded(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """The tokenizer takes words apart from each other, so a thousand go in one call."""
        letters, mixed = [], []
        for word in dict.fromkeys(words):
            (letters if word.decode().isalpha() else mixed).append(word)
        for at in range(0, len(letters), 1000):
            some = letters[at:at + 1000]
            ids = self._ids(b" ".join(some))
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) == len(some):
                raw, ends = ids.tobytes(), (4 * ends).tolist()
                yield from zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends)))
            else:  # letters that the tokenizer parts after all
                mixed.extend(some)
        plain = [w for w in mixed if _MARK not in w]
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = self._ids((b" " + _MARK + b" ").join(some))
            raw, start = ids.tobytes(), 0
            for word, end in zip(some, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]):
                yield word, raw[4 * start:4 * end]
                start = end + 1
        for word in mixed:
            if _MARK in word:
                yield word, self._ids(word).tobytes()

    @staticmethod
    def _words(raw: bytes) -> list[bytes]:
        """The words of a text, those in plain ASCII in lower case, as the tokenizer makes them.

        It takes some letters apart from their accents before it does so, which changes
        what becomes of them; such words stay as they are.  Special tokens are written in lower
        case; their capitals are ordinary text.
        """
        if b"<|" in raw:
            return raw.split()
        if raw.isascii():
            return raw.translate(_TO_LOWER).split()
        return [w.translate(_TO_LOWER) if w.isascii() else w for w in raw.split()]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        raw = [(text or "").encode() for text in texts]
        split = [self._words(r) for r in raw]
        known = self.table.knowing(split)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    def ending(self, signs: str) -> np.ndarray:
        """For each token id, whether it ends a word with one of ``signs``."""
        table = np.zeros(self.tokenizer.get_vocab_size(), bool)
        table[[i for token, i in self.tokenizer.get_vocab().items()
               if token.removesuffix("</w>").strip("\"')")[-1:] in tuple(signs)]] = True
        return table


@cache
def word_ids(path: str) -> WordIds:
    """One table for all tasks that a Python worker runs, as they meet the same words."""
    return WordIds(path)


def best_cuts(places: list[int], penalties: list[float], window: int) -> list[int]:
    """Indices of the places where windows end, from place 0 to the last one.

    A window may span at most ``window`` tokens and costs the padding it needs plus the
    penalty of the place where it ends; no two neighbouring places lie further apart.
    """
    cost = [0.0]  # least total cost of windows up to a place, plus the place itself
    start = [0]
    queue = deque([0])
    for end in range(1, len(places)):
        while places[end] - places[queue[0]] > window:
            queue.popleft()
        best = queue[0]
        total = cost[best] + window + penalties[end]
        start.append(best)
        cost.append(total)
        while queue and cost[queue[-1]] >= total:
            queue.pop()
        queue.append(end)
    cuts, at = [], len(places) - 1
    while at:
        cuts.append(at)
        at = start[at]
    return cuts[::-1]


class Packer:
    """Takes documents' token ids in order and gives out the pieces of full windows."""

    def __init__(self, window: int, sentence_end: np.ndarray, first_sequence: int,
                 sentence_penalty: float = 2.0, inner_penalty: float = 16.0):
        self.window, self.sentence_end, self.sequence = window, sentence_end, first_sequence
        self.sentence_penalty, self.inner_penalty = sentence_penalty, inner_penalty
        self.pieces: list[tuple] = []  # (document, start, ids, all tokens of the document)
        self.waiting = 0  # tokens in them

    def add(self, document: object, ids: np.ndarray) -> None:
        self.pieces.append((document, 0, ids, len(ids)))
        self.waiting += len(ids)

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where a window may end, and the penalty for ending there."""
        ids = np.concatenate([piece[2] for piece in self.pieces])
        ends = np.cumsum([len(piece[2]) for piece in self.pieces])
        penalty = np.full(len(ids) + 1, np.inf)
        penalty[1:][self.sentence_end[ids]] = self.sentence_penalty
        penalty[ends] = penalty[0] = 0
        places = np.flatnonzero(penalty < np.inf)
        for at in np.flatnonzero(np.diff(places) > self.window // 8).tolist():
            inner = penalty[places[at] + 1:places[at + 1]]
            step = max(1, self.window // 64)
            inner[step - 1::step] = self.inner_penalty
        places = np.flatnonzero(penalty < np.inf)
        return places, penalty[places]

    def take(self, last: bool) -> Iterator[tuple]:
        """Pieces as (document, start, ids, document's tokens, sequence, offset).

        Unless these are the last documents, the last window's pieces stay for the next call.
        """
        if not self.pieces:
            return
        places, penalties = self._places()
        cuts = best_cuts(places.tolist(), penalties.tolist(), self.window)
        ends = places[cuts if last else cuts[:-1]].tolist()
        rest, begin, at = [], 0, 0
        for document, start, ids, total in self.pieces:
            while len(ids) and ends:
                part = ids[:ends[0] - at]
                yield document, start, part, total, self.sequence, at - begin
                start, at, ids = start + len(part), at + len(part), ids[len(part):]
                if at == ends[0]:
                    begin = ends.pop(0)
                    self.sequence += 1
            if len(ids):
                rest.append((document, start, ids.copy(), total))
        self.pieces, self.waiting = rest, sum(len(piece[2]) for piece in rest)


def packed(documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
           text: str = "text", doc_id: str = "doc_id", signs: str = ".!?\u3002") -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document's tokens are those of its whole text, then ``end_id``; a null text is
    empty.  Each partition is packed in its stored order as it streams through, so texts
    are not shuffled and only the last sequence of a partition is left part full.  Returns
    a row for each piece of a document: the id as ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  Sequence
    ids are unique, not dense.  Null or repeated document ids change nothing.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = word_ids(tokenizer_path)
        packer = Packer(window, ids_of.ending(signs), TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                for document, ids in zip(some["doc_id"], ids_of(some["text"].to_pylist())):
                    packer.add(document, np.concatenate([ids, end]))
                if packer.waiting >= 128 * window:
                    yield _as_batch(packer.take(False), some.schema.field("doc_id").type)
        yield _as_batch(packer.take(True), pa.null())

    return rows.mapInArrow(pack, f"doc_id {kind}, {PIECES}")


def _as_batch(pieces: Iterator[tuple], kind: pa.DataType) -> pa.RecordBatch:
    document, start, ids, total, sequence, offset = list(zip(*pieces)) or [()] * 6
    if document:
        kind = document[0].type
    return pa.RecordBatch.from_arrays(
        [pa.array([d.as_py() for d in document], kind), pa.array(start, pa.int64()),
         pa.array(list(map(len, ids)), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
         pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
        names=["doc_id", *[name.split()[0] for name in PIECES.split(", ")]])
