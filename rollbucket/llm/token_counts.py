"""Counting the tokens of texts under a unigram segmentation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from rollbucket.llm.wordtable import WordTable

WORD_START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """A log-probability for each piece of a vocabulary file, by Zipf's law over its ranks.

    The file lists pieces from frequent to rare but holds no probabilities.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank + 3) for rank, piece in enumerate(pieces)}


class TrieCounts:
    """Numbers of tokens in the best segmentation of words, by one walk over their trie.

    Sorted words are their trie in depth-first order: each word keeps the scores of the
    prefix that it shares with the word before, and only the rest is worked out.  A
    character that no piece covers falls back to its bytes.
    """

    def __init__(self, scores: dict[str, float], byte_score: float = -20.0):
        self.scores, self.byte_score = scores, byte_score
        self.longest = max(map(len, scores), default=1)

    def __call__(self, words: list[str]) -> Iterator[tuple[str, int]]:
        best, count, before = [0.0], [0], ""
        scores, longest = self.scores, self.longest
        for word in sorted(words):
            path = WORD_START + word
            shared = 0
            for a, b in zip(path, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(path) + 1):
                size = len(path[end - 1].encode("utf-8", "replace"))
                top, tokens = best[end - 1] + size * self.byte_score, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, tokens = best[start] + score, count[start] + 1
                best.append(top)
                count.append(tokens)
            before = path
            yield word, count[-1]


def with_token_counts(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of each whole text.

    Words are separated by white space and split into the pieces of the vocabulary file
    ``model_path`` with the highest total score.  Null and empty texts have none.
    """
    @arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(TrieCounts(piece_scores(model_path)))
        for texts in batches:
            words, tokens = [], []
            for at in range(0, len(texts), 256):
                some = [(t or "").split() for t in texts.slice(at, 256).to_pylist()]
                known = table.knowing(some)
                words.extend(map(len, some))
                tokens.extend(sum(map(known.__getitem__, text)) for text in some)
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["n_words", "n_tokens"])

    return (documents.withColumn("_counts", counted(F.col(text)))
            .withColumns({"n_words": F.col("_counts.n_words"), "n_tokens": F.col("_counts.n_tokens")})
            .drop("_counts"))
