"""Token counts of a unigram tokenizer without making the tokens.

For every distinct word an Aho-Corasick automaton enumerates the vocabulary entries in
it, and a Viterbi pass carries only the best score and its number of pieces.  Counts
equal those of a unigram model with the same vocabulary, ties included.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from delaylake.llm.byte_pairs import CACHED_WORDS, small_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram scores from their ranks, by Zipf's law.

    The file lists pieces by falling frequency, so piece ``r`` gets the score ``-log(r + 1)``.
    """
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())]


class PieceCounter(dict):
    """Number of pieces of each word (given without its leading space), computed at first sight.

    A character that no entry covers counts as its UTF-8 bytes.  Among equal scores the
    path whose last piece begins earliest wins, as in unigram tokenizers.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.pieces(SPACE + word)
        return count

    def pieces(self, text: str) -> int:
        scores, counts, covered = [0.0], [0], False

        def close(position: int) -> None:
            """Let a single unknown character end here if no piece of one character does."""
            if not covered:
                score = scores[position - 1] + self.unknown
                if len(scores) == position:
                    scores.append(score)
                    counts.append(counts[position - 1] + len(text[position - 1].encode()))
                elif score > scores[position]:
                    scores[position] = score
                    counts[position] = counts[position - 1] + len(text[position - 1].encode())

        position = 1
        for last, (length, value) in self.automaton.iter(text):
            while position <= last:
                close(position)
                position, covered = position + 1, False
            score = scores[position - length] + value
            if len(scores) == position:
                scores.append(score)
                counts.append(counts[position - length] + 1)
            elif score > scores[position]:
                scores[position] = score
                counts[position] = counts[position - length] + 1
            covered = covered or length == 1
        while position <= len(text):
            close(position)
            position, covered = position + 1, False
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text; every word takes the one space before it."""
        if not text:
            return 0
        return sum(map(self.__getitem__, text.replace(SPACE, " ").removeprefix(" ").split(" ")))


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(ranked_vocabulary(path))


def piece_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``doc_id, text``.

    Null and empty texts have no tokens; repeated rows are counted each; an empty table
    stays empty.  Other columns are ignored.
    """
    vocabulary_path = vocabulary_path or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary_path)
        for batch in small_batches(batches):
            counts = [pieces.count(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64())})

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")
