"""Recommendations, title matching and films watched together against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from cinelex.operators import titles
from cinelex.sources import tables as T


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def plain_entries(films):
    """(movie_id, title, entry_id, n_ids), comparing all films with each other."""
    read = []
    for movie_id, title in films:
        year = re.search(r"\(([0-9]{4})\)\Z", title)
        name = (title[:year.start()] if year else title).strip().lower()
        name = re.sub(r", (?:the|an|a)\Z", "", re.sub(r"^(?:the|an|a) ", "", name))
        read.append((year and year[1], "".join(c for c in name if c.isalpha() or c.isdecimal())))
    entry = list(range(len(films)))
    for i, (year, name) in enumerate(read):
        for j in range(i):
            if entry[i] != entry[j] and read[j][0] == year:
                other, most = read[j][1], max(len(name), len(read[j][1])) // 8
                if abs(len(name) - len(other)) <= most and edits(name, other) <= most:
                    old, new = entry[i], entry[j]
                    entry = [new if e == old else e for e in entry]
    sizes, first = Counter(entry), {}
    for (movie_id, _), e in zip(films, entry):
        first[e] = min(movie_id, first.get(e, movie_id))
    return sorted((*film, first[e], sizes[e]) for film, e in zip(films, entry))


def test_misspelt_titles(spark):
    random = np.random.default_rng(5)
    # Made-up titles with random edits.
    films = [(1, "Silent Harbour, The (1990)"), (2, "The Silent Harbor (1990)"), (3, "Silent Harbour (1991)"),
             (4, "!!!"), (5, ""), (6, "Été (2001)"), (7, "ete (2001)"), (8, "A (2000)"), (9, "the a, the (2000)")]
    for i in range(250):
        base = "".join(random.choice(list("abcde é1"), random.integers(5, 45)))
        for _ in range(random.integers(1, 4)):
            text = list(base)
            for at in random.integers(0, len(text), random.integers(0, 7)):
                text[at] = random.choice(["", "x", text[at] + "y"])
            films.append((1000 - len(films), "".join(text) + f" ({random.integers(2000, 2003)})"))
    got = titles.matching_entries(spark.createDataFrame(films, "movie_id long, title string"))
    assert sorted(map(tuple, got.collect())) == plain_entries(films)
