"""Token counts of a unigram tokenizer, without building the tokens."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Segments whose counts a task remembers.
REMEMBERED = 400_000
SEGMENT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceCounter:
    """Counts the pieces of the best segmentation of a normalised text.

    Aho-Corasick lists the vocabulary's matches by their ends.  The best way to
    reach an end is the one of highest total score; among equals, the piece
    that starts first.  Pieces never cross from a letter to a blank, so the
    stretches between are counted one by one and remembered.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        odd = (self.model.is_control, self.model.is_unknown, self.model.is_unused, self.model.is_byte)
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids if not any(test(i) for test in odd)}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.bytes = any(self.model.is_byte(i) for i in ids)
        self.whole = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in scores)
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.remembered: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        ready = self.model.normalize(text).replace(" ", BLANK)
        if self.whole:
            return self.best(ready)
        total, known = 0, self.remembered
        for segment in SEGMENT.findall(ready):
            count = known.get(segment)
            if count is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                count = known[segment] = self.best(segment)
            total += count
        return total

    def best(self, text: str) -> int:
        """Best total score and its number of pieces for each prefix."""
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self.matches.iter(text):
            ending[end].append(match)
        scores, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, matches in enumerate(ending, 1):
            best, start, piece, length = float("-inf"), end, False, 0
            for length, score in matches:  # the longest comes first
                total = scores[end - length] + score
                if total > best:
                    best, start, piece = total, end - length, True
            if length != 1 and scores[end - 1] + self.unknown > best:
                best, start, piece = scores[end - 1] + self.unknown, end - 1, False
            if piece:
                own = 1
            elif self.bytes:
                own = len(text[start].encode("utf-8", "replace"))
            else:
                own = 0 if unknown[start] else 1  # neighbouring unknown characters are one piece
            scores[end], counts[end], unknown[end] = best, counts[start] + own, not piece
        return counts[size]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each row, over its whole text.

    ``model_file`` is a SentencePiece model; its pieces and scores are taken as
    a unigram vocabulary.  Null and empty texts have no tokens.  Scores add up
    exactly, whereas a tokenizer that adds in single precision may round ties
    away in texts of many thousand words.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def counted(batches):
        counter = PieceCounter(model)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_tokens bigint")
