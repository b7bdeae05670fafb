"""Page-text jobs against the standard-library HTML parser and plain loops."""

from __future__ import annotations

import collections
import time

import pytest

from cinelex.operators import pages as P
from cinelex.plans import text_jobs
from tests import brute

# A made-up page with an unclosed paragraph, a script holding '</p>', a
# commented-out paragraph and an attribute on an opener.
PAGE = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><p>skip</p>'
        '<p>The <b>cat</b> &amp; a dog<p></p><!-- <p>no</p> --><p class="x">in\nout</p></body></html>')


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_worked_page(spark):
    pages = _pages(spark, [(1, "u", None, PAGE), (2, "v", None, None)])
    got = sorted((r.para_no, r.text) for r in P.html_paragraphs(pages, skip=0).collect())
    assert got == [(0, "skip"), (1, "The cat & a dog"), (2, ""), (3, "in\nout")]
    kept = sorted(r.para_no for r in P.html_paragraphs(pages).collect())
    assert kept == [1, 2, 3]


def test_small_word_ratio_cases(spark):
    paras = spark.createDataFrame(
        [(1, 1, "The cat and a dog."), (1, 2, "In 1999, on-line"), (1, 3, "the\nend"),
         (1, 4, "Été à Paris"), (1, 5, "42 !"), (1, 6, "")],
        "page_id long, para_no int, text string")
    got = {r.para_no: r for r in P.small_word_ratio(paras).collect()}
    assert got[1].ratio == pytest.approx(0.6)
    assert got[2].ratio == pytest.approx(0.5)
    assert got[3].ratio == 0.0 and got[3].n_words == 1
    assert got[4].ratio == 0.0 and got[4].n_words == 3
    assert got[5].ratio is None and got[6].ratio is None


def _collect_pages(spark, data_dir):
    return {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/wiki_pages.parquet").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paragraphs_match_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = _collect_pages(spark, data_dir)
    want = sorted((pid, i, t) for pid, h in pages.items() for i, t in brute.paragraphs(h))
    got = sorted((r.page_id, r.para_no, r.text) for r in text_jobs.html_paragraphs(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_and_vocabulary_match_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = _collect_pages(spark, data_dir)
    want = sorted((pid, i, w) for pid, h in pages.items() for i, w in enumerate(brute.page_words(h)))
    got = sorted((r.page_id, r.pos, r.word) for r in text_jobs.html_words(spark, data_dir).collect())
    assert got == want
    vocab = collections.Counter(w for _, _, w in want)
    got_vocab = {r.word: r.freq for r in text_jobs.page_vocabulary(spark, data_dir).collect()}
    assert got_vocab == dict(vocab)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_ratios_and_stats_match_loops(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = _collect_pages(spark, data_dir)
    tokens = {(pid, i): brute.words(t, lower=True) for pid, h in pages.items() for i, t in brute.paragraphs(h)}
    got_tokens = sorted((r.page_id, r.para_no, r.pos, r.word) for r in text_jobs.tokenize_words(spark, data_dir).collect())
    assert got_tokens == sorted((k[0], k[1], i, w) for k, ws in tokens.items() for i, w in enumerate(ws))
    ratios = {(r.page_id, r.para_no): r for r in text_jobs.small_word_ratio(spark, data_dir).collect()}
    assert set(ratios) == set(tokens)
    for key, ws in tokens.items():
        n_small = sum(w in brute.SMALL for w in ws)
        r = ratios[key]
        assert (r.n_words, r.n_small) == (len(ws), n_small)
        assert r.ratio == (n_small / len(ws) if ws else None)
    stats = {r.page_id: r for r in text_jobs.paragraph_stats(spark, data_dir).collect()}
    for pid in {k[0] for k in tokens}:
        mine = [ws for k, ws in tokens.items() if k[0] == pid]
        s = stats[pid]
        assert s.n_paragraphs == len(mine)
        assert s.n_empty == sum(1 for ws in mine if not ws)
        assert s.n_words == sum(len(ws) for ws in mine)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sections_match_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = _collect_pages(spark, data_dir)
    want = {}
    for pid, h in pages.items():
        per = collections.defaultdict(collections.Counter)
        heads = {}
        for _, sec, head, text in brute.sections(h):
            heads[sec] = head
            per[sec].update(w for w in brute.words(text, lower=True) if w in brute.SMALL)
            per[sec]["__seen__"] += 0
        for sec, counts in per.items():
            total = sum(counts[w] for w in brute.SMALL)
            for w in brute.SMALL:
                want[(pid, sec, w)] = (heads[sec], counts[w], counts[w] / total if total else None)
    got = {(r.page_id, r.section_no, r.word): (r.heading, r.n, r.share)
           for r in text_jobs.section_small_word_distribution(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, (head, n, share) in want.items():
        g = got[key]
        assert g[0] == head and g[1] == n
        assert (g[2] is None and share is None) or g[2] == pytest.approx(share)


# Made-up strings with awkward character references.
REFERENCE_CASES = [
    "plain", "a &amp; b", "&AMP; caps", "&lang;x&rang;", "&#65;&#x41;&#X41;", "&#0;", "&#128; euro",
    "&#xD800;", "&copy2019", "&amp", "a & b", "&#00000065;", "&notit;", "&#1114111;", "&#xFFFE;",
    "&#9;&#10;&#13;", "&&amp;", "&amp;amp;", "&eacute;t&eacute; &middot; &ndash; &nbsp;&#160;",
    "&zzzz;", "&#x1F600;", "&#55296;", "& ;", "&;", "&#;", "&#x;", None, "",
]


def test_reference_decoding_matches_standard_decoder(spark):
    import html as std
    from pyspark.sql import functions as F
    from cinelex.functions.html import decode_references
    df = spark.createDataFrame([(i, t) for i, t in enumerate(REFERENCE_CASES)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", decode_references(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(REFERENCE_CASES):
        assert got[i] == (None if t is None else std.unescape(t)), t


def test_stray_angle_brackets_neither_crash_nor_lose_words(spark):
    lost = "<p>if x <y then</p><p>keep these words</p><p>a <b>bold</b> end</p>"
    long = "<p>first</p><p>x <y " + "many words without an end " * 4000
    pages = spark.createDataFrame([(1, lost), (2, long)], "page_id long, html string")
    words = {}
    for row in P.html_words(pages).orderBy("page_id", "pos").collect():
        words.setdefault(row.page_id, []).append(row.word)
    assert " ".join(words[1]).endswith("keep these words a bold end")
    assert words[2][:2] == ["first", "x"] and len(words[2]) > 20_000
    assert P.html_paragraphs(pages).count() == 3


def test_article_body_only(spark):
    # Made-up pages: nested divs, an id inside another attribute's value, a body never closed.
    body = '<p>drop</p><div><p>The end</p></div><a title="</div>">x</a><p>last one'
    rows = [(1, "u", None, f'<p>menu</p><DIV class=a ID="article-text">{body}</div><p>footer</p>'),
            (2, "u", None, f"<div title='id=article-text'><p>no</p></div><div id=article-text>{body}"),
            (3, "u", None, "<div data-id='article-text'><p>a</p><p>b</p></div>"), (4, "u", None, None),
            (5, "u", None, f"<div id='article-text'>{body}</div><div id='article-text'><p>a<p>b</div>")]
    got = P.html_paragraphs(_pages(spark, rows), 1, "article-text").collect()
    assert sorted((r.page_id, r.para_no, r.text) for r in got) == [
        (page, number, text) for page in (1, 2, 5) for number, text in ((1, "The end"), (2, "last one"))]


def test_article_ratios_follow_paragraph_ratios(spark, sf0001):
    rows = text_jobs.article_small_word_ratios(spark, sf0001).collect()
    paragraphs = collections.Counter(r.text for r in text_jobs.html_paragraphs(spark, sf0001, skip=0).collect())
    assert rows and not collections.Counter(r.text for r in rows) - paragraphs
    assert all(r.ratio == (r.n_small / r.n_words if r.n_words else None) for r in rows)


@pytest.mark.parametrize("start", ["<!--", "<a ", "<p ", "<", "<b x='"])
def test_unclosed_markup_takes_linear_time(spark, start):
    # Made-up page: one megabyte of tags or comments that never end.
    unclosed = start * (1_000_000 // len(start))
    pages = spark.createDataFrame([(1, f"<p>a &lt; b</p><p>c {unclosed}")], "page_id long, html string")
    began = time.perf_counter()
    texts = [row.text for row in P.html_paragraphs(pages, skip=0).collect()]
    words = P.html_words(pages).count()
    assert time.perf_counter() - began < 20
    assert texts[0] == "a < b" and texts[1].startswith("c ") and words > 0
    assert texts[1] == ("c " if start == "<p " else f"c {unclosed}")


def test_pages_are_not_shuffled_by_default(spark, sf0001):
    spread = spark.conf.get("spark.cinelex.spreadTasks")
    spark.conf.unset("spark.cinelex.spreadTasks")
    try:
        plan = text_jobs.html_paragraphs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.cinelex.spreadTasks", spread)
    assert "Exchange" not in plan


def test_page_texts_reach_python_a_few_at_a_time(spark, capsys):
    # An Arrow batch holds 10,000 rows however long they are.
    pages = _pages(spark, [(1, "u", None, PAGE)])
    for job in (P.html_words(pages), P.html_paragraphs(pages, block_id="x")):
        job.explain()
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
