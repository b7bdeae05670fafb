"""Tokens, small words and letter substitution as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The small words whose share of a paragraph's tokens is measured.
SMALL_WORDS = ["and", "or", "the", "a", "an", "at", "on", "in"]

NON_LETTER = r"[^\p{L}]"


def letter_words(text: Column, lower: bool = False, separator: str = " ") -> Column:
    """Letter-only words of a text, in order.

    The text is split on ``separator`` only (words on either side of a newline
    fuse), every character that is not a Unicode letter is deleted from each
    piece, and empty pieces are dropped.  Deleting the non-letters of the
    whole text (the separator aside) before splitting gives the same pieces
    with one regular-expression pass per text instead of one per word.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    source = F.lower(text) if lower else text
    sep = "\\x{%x}" % ord(separator)
    pieces = F.split(F.regexp_replace(source, "[^\\p{L}" + sep + "]", ""), sep, -1)
    return F.filter(pieces, lambda w: w != "")


def count_small(tokens: Column) -> Column:
    """Number of tokens that are small words (repeats count)."""
    return F.size(F.filter(tokens, lambda w: w.isin(SMALL_WORDS)))


def change_letter(words: Column, row_id: Column, letter: Column | str, seed: int = 0) -> Column:
    """Substitute a letter in every word of a word row, reproducibly.

    For word ``j`` of a row, a position is drawn from a 64-bit hash of
    ``(seed, row_id, j)``; every occurrence of the character found there is
    replaced by ``letter``.  Empty words stay empty.  The draw depends only on
    the row's key, so any partitioning gives the same output.
    """
    letter_col = F.lit(letter) if isinstance(letter, str) else letter

    def one(w: Column, j: Column) -> Column:
        n = F.length(w)
        pos = F.pmod(F.xxhash64(F.lit(seed), row_id, j), n.cast("long")) + 1
        chosen = F.substr(w, pos.cast("int"), F.lit(1))
        return F.when(n == 0, w).otherwise(F.replace(w, chosen, letter_col))

    return F.transform(words, one)
