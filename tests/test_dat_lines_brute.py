"""Line validation and scans against a plain-Python statement of the rules, on whole tables."""

from __future__ import annotations

import pytest

from cinelex.plans import ingest_jobs

AGES = {1, 18, 25, 35, 45, 50, 56}


def _strip(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _num(x, bits=64):
    if x is None or x == "" or not (x.isascii() and x.isdigit()):
        return None
    v = int(x)
    return v if v < 2 ** (bits - 1) else None


def _valid(file_name: str, line: str) -> bool:
    line = _strip(line)
    if line == "" or line != line.strip():
        return False
    f = line.split("::")
    if file_name == "users.dat":
        return (len(f) == 5 and _num(f[0]) is not None and f[1] in ("M", "F")
                and _num(f[2]) in AGES and _num(f[3]) is not None and 0 <= _num(f[3]) <= 20)
    if file_name == "movies.dat":
        return len(f) == 3 and _num(f[0]) is not None and f[1] != ""
    if file_name == "ratings.dat":
        return (len(f) == 4 and _num(f[0]) is not None and _num(f[1]) is not None
                and _num(f[2]) is not None and 1 <= _num(f[2]) <= 5 and _num(f[3]) is not None)
    return False


def _get(f, i):
    return f[i] if i < len(f) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_and_scans_match_rules(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    lines = {r.line_id: (r.file_name, r.line) for r in
             spark.read.parquet(f"{data_dir}/dat_lines.parquet").collect()}
    got = {r.line_id: (r.file_name, r.valid) for r in
           ingest_jobs.ingest_dat_files(spark, data_dir, f"{scratch}/ingest").collect()}
    assert got == {i: (fn, _valid(fn, ln)) for i, (fn, ln) in lines.items()}

    ratings = {r.line_id: tuple(r)[1:] for r in ingest_jobs.scan_ratings(spark, data_dir).collect()}
    users = {r.line_id: tuple(r)[1:] for r in ingest_jobs.scan_users(spark, data_dir).collect()}
    movies = {r.line_id: tuple(r)[1:] for r in ingest_jobs.scan_movies(spark, data_dir).collect()}
    for i, (fn, ln) in lines.items():
        f = _strip(ln).split("::")
        if fn == "ratings.dat":
            vals = (_num(_get(f, 0)), _num(_get(f, 1)), _num(_get(f, 2), 32), _num(_get(f, 3)))
            assert ratings[i] == vals + (len(f) != 4 or None in vals,)
        elif fn == "users.dat":
            uid, age, occ = _num(_get(f, 0)), _num(_get(f, 2), 32), _num(_get(f, 3), 32)
            assert users[i] == (uid, _get(f, 1), age, occ, _get(f, 4),
                                len(f) != 5 or None in (uid, age, occ))
        elif fn == "movies.dat":
            mid, title = _num(_get(f, 0)), _get(f, 1)
            assert movies[i] == (mid, title, _get(f, 2), len(f) != 3 or mid is None or not title)
    assert len(ratings) + len(users) + len(movies) == len(lines)
