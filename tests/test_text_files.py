"""Jobs that read raw text files, on small files that the tests write."""

from __future__ import annotations

from pathlib import Path

from cinelex.plans import ingest_jobs, text_jobs

# Made-up files: a repeated user line, a repeated rating, an unknown film and bad lines.
USERS = "﻿1::F::25::12::10001\n1::F::25::12::10001\r\n2::M::1::10::20002\n3::X::25::1::30003\n"
MOVIES = "7::Café (1990)::Drama\n8::Beta (1991)::Comedy|War\n\n"
RATINGS = "1::8::4::100\n1::7::5::101\n1::8::4::100\n1::9::3::102\n2::9::3::103\n3::7::1::104\nbroken\n"


def _write(folder: str, encoding: str) -> None:
    for name, text in (("users", USERS), ("movies", MOVIES), ("ratings", RATINGS)):
        if encoding != "utf-8":
            text = text.lstrip("﻿")
        Path(folder, f"{name}.dat").write_bytes(text.encode(encoding))


def test_profiles_from_raw_files(spark, scratch):
    for encoding in ("utf-8", "iso-8859-1"):
        folder = Path(scratch, encoding)
        folder.mkdir()
        _write(str(folder), encoding)
        out = f"{folder}/out"
        rows = ingest_jobs.profiles_from_dat_files(spark, str(folder), out, encoding.upper()).collect()
        bag = [("Beta (1991)", 4, "Comedy|War"), ("Beta (1991)", 4, "Comedy|War"), ("Café (1990)", 5, "Drama")]
        assert [(r.user_id, r.age, [tuple(x) for x in r.ratings], r.n_ratings) for r in rows] == [(1, 25, bag, 3)] * 2
        bad = sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect())
        assert bad == ["", "3::X::25::1::30003", "broken"]


def test_word_file_lines_and_words(spark, scratch):
    path = Path(scratch, "words.txt")
    path.write_bytes("a;;b;;\r\nx y; É\rz\n\na;;b;;\n".encode())
    rows = text_jobs.word_file_save_and_reload(spark, str(path)).collect()
    got = sorted((tuple(r.words), r.n_words) for r in rows)
    assert got == sorted([(("a", "", "b"), 3)] * 2 + [(("x y", " É"), 2), (("z",), 1), (("",), 1)])
