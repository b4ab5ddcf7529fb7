"""Token counts of documents under a unigram model, by one pass over a trie of words.

The best split of a word into pieces is found from left to right: the best score of each
prefix follows from those of shorter ones.  The distinct words of a batch, in order, are
the walk through their trie: a word takes over the scores of the prefix it shares with the
one before, so that each prefix is scored once.  What is kept of a word is the number of
pieces at its end.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log weights of a vocabulary file's pieces: by Zipf's law from their rank, as such files hold no frequencies."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank + 10) for rank, piece in enumerate(pieces)}


class PieceCounter:
    """Numbers of pieces of words, each with a blank before it; emptied when it holds ``limit`` words."""

    def __init__(self, scores: dict[str, float], limit: int = 500_000):
        self.scores, self.limit = scores, limit
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Score the new ones among ``words``."""
        new = set(words) - self.known.keys()
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = set(words)
        before, best = "", [(0.0, 0)]  # for each prefix of ``before``: score, minus the number of pieces
        for plain in sorted(new):
            word = SPACE + plain
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best.append(self._best(word, end, best))
            before, self.known[plain] = word, -best[-1][1]

    def _best(self, word: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        found = []
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None:
                found.append((best[start][0] + score, best[start][1] - 1))
        if found:
            return max(found)
        size = len(word[end - 1].encode())  # a character that no piece covers counts as its bytes
        return best[end - 1][0] + size * self.unknown, best[end - 1][1] - size

    def count(self, words: list[str]) -> int:
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    """One per Python worker: the tasks that follow each other there share what is known."""
    return PieceCounter(piece_scores(path))


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                texts = [text.split() for text in part.column("text").to_pylist()]
                counter.learn({word for words in texts for word in words})
                n_tokens = [counter.count(words) for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a SentencePiece model (default: ``piece_bpe_32k.model`` in
    the folder TOKENIZER_DIR names).  Words are what stands between blanks; of splits with
    the same score, the one with fewest pieces counts.  Null and blank texts have 0 of both.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _count(vocabulary), f"doc_id {kind}, n_words long, n_tokens long"
    )
