"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer picks the segmentation of a text with the highest sum of
piece scores.  To count tokens only that best score and its number of pieces
are needed for each position, so no tokens, offsets or back pointers are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cinelex.llm.common import key_type, keyed_texts, map_texts

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_SEGMENTS = 400_000
CACHED_LENGTH = 64

# Pieces hold the space mark only at their start, so none crosses from a
# visible character into a space mark: each of these segments is optimal alone.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter(dict):
    """Segment to piece count; a missing segment is worked out when first asked for.

    ``pieces`` are (text, score) pairs.  A character that no single-character
    piece covers may stand alone at the lowest score less a penalty; it counts
    as one piece for each of its UTF-8 bytes when ``byte_fallback`` is set, and
    otherwise one piece for each run of such characters.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for text, score in pieces:
            if SPACE in text.lstrip(SPACE):
                raise ValueError(f"piece {text!r} has a space mark after a visible character")
            self.matches.add_word(text, (len(text), score))
        self.matches.make_automaton()
        self.single = frozenset(text for text, _ in pieces if len(text) == 1)
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def best(self, segment: str) -> tuple[float, int]:
        """Highest score and its piece count.  Of equal scores, the one whose last
        piece is longest wins at every position, as in the tokenizer."""
        if not self.single.issuperset(segment):
            return self._best_with_unknown(segment)
        scores = [0.0] + [float("-inf")] * len(segment)
        counts = [0] * len(scores)
        # Matches come by their end, the longest first.
        for last, (length, score) in self.matches.iter(segment):
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:
                scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        return scores[-1], counts[-1]

    def _best_with_unknown(self, segment: str) -> tuple[float, int]:
        """The same for a segment with characters that may have to stand alone."""
        ending = defaultdict(list)
        for last, piece in self.matches.iter(segment):
            ending[last].append(piece)
        scores, counts, unknown_end = [0.0], [0], [False]
        for last, char in enumerate(segment):
            top, count, unknown = float("-inf"), 0, False
            for length, score in ending.pop(last, ()):
                if scores[last + 1 - length] + score > top:
                    top = scores[last + 1 - length] + score
                    count = counts[last + 1 - length] + 1
            if char not in self.single and scores[last] + self.unknown > top:
                top, unknown = scores[last] + self.unknown, True
                count = counts[last] + (len(char.encode()) if self.byte_fallback
                                        else not unknown_end[last])
            scores.append(top)
            counts.append(count)
            unknown_end.append(unknown)
        return scores[-1], counts[-1]

    def __missing__(self, segment: str) -> int:
        count = self.best(segment)[1]
        if len(segment) <= CACHED_LENGTH:
            if len(self) >= CACHED_SEGMENTS:
                self.clear()
            self[segment] = count
        return count

    def count(self, text: str) -> int:
        """Pieces of a text; one space mark is put before it, as the tokenizer does."""
        if not text:
            return 0
        return sum(map(self.__getitem__, SEGMENT.findall(SPACE + text.replace(" ", SPACE))))


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Ordinary pieces and their scores from a sentencepiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                    or model.is_unused(i))]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text", byte_fallback: bool = True) -> DataFrame:
    """Token count of every text; returns ``id_col`` and ``n_tokens`` (long).

    ``pieces`` is the vocabulary.  Null and empty texts have 0 tokens; null and
    repeated keys pass through.
    """
    # A worker process unpacks the counter once, so its cache serves later tasks too.
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces, byte_fallback))

    def per_slice(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        counts = [counter.value.count(text.decode("utf-8", "replace")) for text in texts]
        return pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.int64())],
                                          [id_col, "n_tokens"])

    return map_texts(keyed_texts(docs, id_col, text_col), per_slice,
                     f"`{id_col}` {key_type(docs, id_col)}, n_tokens long")
