"""Films that were entered more than once under differently typed titles.

Two films match when their years agree and one name turns into the other by at
most one edit for every EACH characters of the longer name.  Names are not
compared with each other at large: the longer name is cut into one piece more
than it may have edits, so at least one piece stands unchanged in the shorter
name, near its own place.  Only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinelex.operators.components import smallest_reachable

EACH = 8
YEAR = r"\((\d{4})\)\z"
ARTICLES = r"^(?:the|an|a) |, (?:the|an|a)\z"


def year_of(title: Column) -> Column:
    """The four digits in parentheses that end a title; empty without them."""
    return F.regexp_extract(title, YEAR, 1)


def name_of(title: Column) -> Column:
    """The letters and digits of a title in lower case, without its year and articles."""
    name = F.lower(F.regexp_replace(F.regexp_replace(title, YEAR, ""), r"(?U)^\s+|\s+\z", ""))
    return F.regexp_replace(F.regexp_replace(name, ARTICLES, ""), r"[^\p{L}\p{Nd}]", "")


def _piece(length: str, number: str, name: str, at: str) -> str:
    """SQL for a piece of a name of ``length`` characters, read at ``at`` from 0: pieces differ in size by at most one."""
    size = f"({length} div ({length} div {EACH} + 1) + int({number} < {length} % ({length} div {EACH} + 1)))"
    return f"named_struct('length', {length}, 'number', {number}, 'piece', substring({name}, {at} + 1, {size}))"


def _start(length: str, number: str) -> str:
    return f"({number} * ({length} div ({length} div {EACH} + 1)) + least({number}, {length} % ({length} div {EACH} + 1)))"


def _own_pieces() -> Column:
    """All pieces of the column ``name``."""
    return F.expr(f"transform(sequence(0, size div {EACH}), i -> {_piece('size', 'i', 'name', _start('size', 'i'))})")


def _possible_pieces() -> Column:
    """Every piece that a longer or equally long name may share with the column ``name``.

    A piece that starts at s in a name of n characters and at s - d here takes at least
    \\|d\\| edits before it and \\|n - size - d\\| after it, which bounds d.
    """
    edits, longer = f"(n div {EACH})", "(n - size)"
    shifts = f"sequence(-(({edits} - {longer}) div 2), ({edits} + {longer}) div 2)"
    at = f"({_start('n', 'i')} - d)"
    return F.expr(f"""flatten(flatten(transform(
        filter(sequence(size, size + size div {EACH - 1}), n -> n - n div {EACH} <= size),
        n -> transform(sequence(0, n div {EACH}), i -> transform(
            filter({shifts}, d -> {at} >= 0 and {at} < size), d -> {_piece('n', 'i', 'name', at)})))))""")


def matching_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids whose names match; ``names`` holds (id, year, name), each name once a year."""
    sized = names.withColumn("size", F.length("name")).where(f"size >= {EACH - 1}")
    longer = sized.where(f"size >= {EACH}").select(F.col("id").alias("a"), F.col("name").alias("name_a"), "year",
                                                   F.inline(_own_pieces()))
    shorter = sized.select(F.col("id").alias("b"), F.col("name").alias("name_b"), "year", F.inline(_possible_pieces()))
    met = longer.join(shorter, ["year", "length", "number", "piece"]).where("a <> b")
    edits = F.expr(f"levenshtein(name_a, name_b, length div {EACH})")
    return met.where(edits >= 0).select("a", "b").distinct()


def matching_entries(films: DataFrame) -> DataFrame:
    """The entry of every film: (movie_id, title, entry_id, n_ids).

    ``entry_id`` is the lowest id that matches reach, ``n_ids`` the films of the entry.
    """
    read = films.select("movie_id", "title", year_of(F.col("title")).alias("year"), name_of(F.col("title")).alias("name"))
    names = read.groupBy("year", "name").agg(F.min("movie_id").alias("id"))
    reached = smallest_reachable(matching_names(names))
    entries = names.join(reached, "id", "left").select("year", "name", F.coalesce("label", "id").alias("entry_id"))
    found = read.join(entries, ["year", "name"]).select("movie_id", "title", "entry_id")
    sizes = found.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return found.join(sizes, "entry_id").select("movie_id", "title", "entry_id", "n_ids")
