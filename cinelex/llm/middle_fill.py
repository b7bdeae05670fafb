"""Fill-in-the-middle training texts: move the middle of a text behind its end.

Both cuts fall between units (tokens or characters) at random places.  Finding
them takes the number of units before any position of a text.  A wavelet matrix
over the classes of its UTF-8 bytes gives that number as a sum of ranks, for many
texts at once, and bisection on it finds where a given unit ends.  No text is
cut into a list of its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelex.llm.common import key_type, keyed_texts, map_texts

# Classes of bytes.  A token is a run of ASCII letters or one other character.
INSIDE, LETTER, FIRST_LETTER, OTHER = range(4)
STARTS = {"token": (FIRST_LETTER, OTHER), "character": (LETTER, FIRST_LETTER, OTHER)}
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MOST_BYTES = 8_000_000


class WaveletMatrix:
    """How often each of four classes occurs before any position of a sequence.

    Each level holds one bit of the classes, as 64-bit words with the number of
    ones before each word; the next level has the zeros first, then the ones.
    """

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]]
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``kind`` before each position ``at``."""
        ends = np.r_[0, at]
        for bit, words, before, zeros in self.levels:
            word, rest = ends // 64, (ends % 64).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            ends = zeros + ones if kind >> bit & 1 else ends - ones
        return ends[1:] - ends[0]

    def count(self, kinds: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(self.rank(kind, at) for kind in kinds)


def byte_classes(joined: bytes, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that lie one after the other from ``starts`` on."""
    codes = np.frombuffer(joined, np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    follows = np.r_[False, letter[:-1]][:len(codes)]
    follows[starts[starts < len(codes)]] = False
    inside = codes & 0xC0 == 0x80
    return np.where(letter, np.where(follows, LETTER, FIRST_LETTER), np.where(inside, INSIDE, OTHER)).astype(np.uint8)


def _last_with(matrix: WaveletMatrix, kinds: tuple[int, ...], count: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> np.ndarray:
    """The last position from ``starts`` to ``ends`` with at most ``count`` units before it."""
    low, high = starts, ends
    while (low < high).any():
        half = (low + high + 1) // 2
        fits = matrix.count(kinds, half) <= count
        low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
    return low


def _cuts(texts: list[bytes], draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, ...]:
    """Units of each text, both cuts in bytes, and the characters before and between them."""
    ends = np.cumsum([len(text) for text in texts])
    starts = np.r_[0, ends[:-1]]
    matrix, kinds = WaveletMatrix(byte_classes(b"".join(texts), starts)), STARTS[unit]
    before = matrix.count(kinds, starts)
    n = matrix.count(kinds, ends) - before
    one, other = (draw % (n + 1) for draw in draws)
    first, second = (_last_with(matrix, kinds, before + units, starts, ends)
                     for units in (np.minimum(one, other), np.maximum(one, other)))
    characters = [matrix.count(STARTS["character"], at) for at in (starts, first, second)]
    return (n, first - starts, second - starts, characters[1] - characters[0], characters[2] - characters[1])


def _groups(texts: list[bytes]) -> list[slice]:
    """Neighbouring texts of about MOST_BYTES together."""
    parts = np.cumsum([len(text) for text in texts]) // MOST_BYTES
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "token",
              plain: int = 10, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Cut every text into prefix, middle and suffix and put the middle last: one row per input row.

    Returns ``id_col``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``plain`` percent of the texts stay as they
    are; ``suffix_first`` percent of the others have form ``spm`` (suffix, prefix,
    middle), the rest ``psm``.  Empty texts and texts that hold one of the marks
    stay plain; null counts as empty.  The key and ``seed`` alone decide the
    draws, so equal rows get equal results; rows without a key share one draw.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    keyed = keyed_texts(docs.select(F.struct(F.col(id_col).alias("id"), *draws).alias("key"), text_col),
                        "key", text_col)

    def per_slice(keys: pa.StructArray, texts: list[bytes]) -> pa.RecordBatch:
        drawn = [keys.field(f"h{i}").to_numpy() for i in range(4)]
        rows = []
        for part in _groups(texts):
            cuts = _cuts(texts[part], [drawn[0][part], drawn[1][part]], unit)
            for text, n, first, second, before, between, how, order in zip(
                    texts[part], *(column.tolist() for column in cuts), drawn[2][part], drawn[3][part]):
                if not text or how % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                ends = [PREFIX + text[:first], SUFFIX + text[second:]]
                form = "spm" if order % 100 < suffix_first else "psm"
                rows.append((n, form, before, between, b"".join(
                    [*(ends if form == "psm" else ends[::-1]), MIDDLE, text[first:second]])))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([keys.field("id"), *map(pa.array, zip(*rows), kinds)],
                                          [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_texts(keyed, per_slice, f"`{id_col}` {key_type(docs, id_col)}, n long, form string, "
                     "prefix_chars long, middle_chars long, output binary"
                     ).withColumn("output", F.col("output").cast("string"))


def original(output: Column | str, form: Column | str) -> Column:
    """The text that ``rearrange`` turned into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    prefix, suffix, middle = (mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    psm = F.concat(between(prefix, suffix), F.substring_index(output, middle, -1), between(suffix, middle))
    spm = F.concat(between(prefix, middle), F.substring_index(output, middle, -1), between(suffix, prefix))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
