"""Genre names and the expression that normalises a pipe-joined genre string."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 18 standard genre names of the movies file, in their list order.
STANDARD_GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]

# Age band codes of the users file (1 means under 18).
AGE_BANDS = [1, 18, 25, 35, 45, 50, 56]


def _lookup() -> Column:
    """Map from lower-cased genre name to its standard spelling."""
    pairs = []
    for name in STANDARD_GENRES:
        pairs += [F.lit(name.lower()), F.lit(name)]
    return F.create_map(*pairs)


def standard_genres(genres: Column) -> Column:
    """Array of the distinct standard genres named in a pipe-joined string.

    Pieces are trimmed of white space and matched ignoring case; unknown names,
    empty pieces and NULL strings contribute nothing.  The result keeps the
    order of first appearance and holds each genre once.
    """
    lookup = _lookup()
    pieces = F.split(F.coalesce(genres, F.lit("")), r"\|", -1)
    mapped = F.transform(
        pieces,
        lambda p: F.try_element_at(
            lookup, F.lower(F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))),
    )
    return F.array_distinct(F.filter(mapped, lambda g: g.isNotNull()))


def genre_bits(genres: Column) -> Column:
    """The standard genres of a pipe-joined string as one bit each, the first of the list lowest."""
    places = F.create_map(*(F.lit(value) for at, name in enumerate(STANDARD_GENRES) for value in (name, 1 << at)))
    return F.aggregate(standard_genres(genres), F.lit(0), lambda bits, name: bits.bitwiseOR(places[name]))


def has_genre(bits: Column, name: str) -> Column:
    return bits.bitwiseAND(1 << STANDARD_GENRES.index(name)) != 0
