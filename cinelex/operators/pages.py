"""Page-text analytics: paragraphs, words, vocabulary and small-word ratios.

Pages arrive as a table ``(page_id, ..., html)``.  Each page is cut into
paragraphs or words inside its own row, so none of these jobs needs a shuffle
until words are counted across pages (a map-side combined aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cinelex.functions import html as H
from cinelex.functions.text import SMALL_WORDS, count_small, letter_words
from cinelex.session import checkpoint_root


def html_paragraphs(pages: DataFrame, skip: int = 1, block_id: str | None = None) -> DataFrame:
    """Paragraph texts of every page in document order; numbers below ``skip`` dropped.

    With ``block_id``, only the paragraphs inside the div of that id count (and
    are numbered); pages without such a div give no rows.
    """
    clean = (pages.where(F.col("html").isNotNull())
             .select("page_id", H.visible_html(F.col("html")).alias("clean")))
    if block_id is not None:
        clean = clean.select("page_id", H.div_content(F.col("clean"), block_id).alias("clean"))
    raw = (clean.select("page_id", F.posexplode(H.paragraph_chunks(F.col("clean"))).alias("idx", "chunk"))
           .where(F.col("idx") >= 1 + skip)
           .select("page_id", (F.col("idx") - 1).cast("int").alias("para_no"),
                   H.paragraph_markup_text(F.col("chunk")).alias("raw")))
    return raw.select("page_id", "para_no", H.decode_references(F.col("raw")).alias("text"))


def html_words(pages: DataFrame) -> DataFrame:
    """All text of each page as letter-only words (case kept) with positions."""
    raw = (pages.where(F.col("html").isNotNull())
           .select("page_id", H.page_markup_text(F.col("html")).alias("raw")))
    text = raw.select("page_id", H.decode_references(F.col("raw")).alias("text"))
    return (text.select("page_id", F.posexplode(letter_words(F.col("text"))).alias("pos", "word"))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "word"))


def word_frequencies(words: DataFrame) -> DataFrame:
    """Distinct words with their number of occurrences."""
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("freq"))


def page_vocabulary(pages: DataFrame) -> DataFrame:
    """Distinct words of all pages with their frequencies, case kept."""
    return word_frequencies(html_words(pages))


def paragraph_tokens(paragraphs: DataFrame, *keep: str) -> DataFrame:
    """Paragraphs with their lower-cased letter-only tokens as an array."""
    return paragraphs.select("page_id", "para_no", *keep,
                             letter_words(F.col("text"), lower=True).alias("tokens"))


def tokenize_words(paragraphs: DataFrame) -> DataFrame:
    """One row per token of each paragraph with its 0-based position."""
    return (paragraph_tokens(paragraphs)
            .select("page_id", "para_no", F.posexplode("tokens").alias("pos", "word"))
            .select("page_id", "para_no", F.col("pos").cast("int").alias("pos"), "word"))


def small_word_ratio(paragraphs: DataFrame, *keep: str) -> DataFrame:
    """Per paragraph: tokens, small-word tokens and their ratio (NULL without tokens)."""
    tokens = paragraph_tokens(paragraphs, *keep)
    n_words = F.size("tokens").cast("int")
    n_small = count_small(F.col("tokens")).cast("int")
    return tokens.select("page_id", "para_no", *keep, n_words.alias("n_words"), n_small.alias("n_small"),
                         F.try_divide(n_small.cast("double"), n_words.cast("double")).alias("ratio"))


def paragraph_stats(ratios: DataFrame) -> DataFrame:
    """Per page: kept paragraphs, empty ones, tokens, small words and the page ratio."""
    return (ratios.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_paragraphs"),
        F.count(F.when(F.col("n_words") == 0, 1)).cast("bigint").alias("n_empty"),
        F.sum("n_words").cast("bigint").alias("n_words"),
        F.sum("n_small").cast("bigint").alias("n_small"))
        .withColumn("ratio", F.try_divide(F.col("n_small").cast("double"), F.col("n_words").cast("double"))))


def paragraph_lines(paragraphs: DataFrame) -> DataFrame:
    """Export records 'page_id<TAB>para_no<TAB>text' with line breaks and tabs as spaces."""
    flat = F.regexp_replace(F.col("text"), r"[\r\n\t]", " ")
    return paragraphs.select("page_id", "para_no", F.concat_ws(
        "\t", F.col("page_id").cast("string"), F.col("para_no").cast("string"), flat).alias("line"))


def ratio_lines(ratios: DataFrame) -> DataFrame:
    """Export records 'page_id<TAB>para_no<TAB>ratio' (empty ratio when undefined)."""
    ratio = F.coalesce(F.col("ratio").cast("string"), F.lit(""))
    return ratios.select(F.concat_ws("\t", F.col("page_id").cast("string"),
                                     F.col("para_no").cast("string"), ratio).alias("line"))


def _equals(word: str):
    return lambda w: w == word


def section_paragraphs(pages: DataFrame, skip: int = 1) -> DataFrame:
    """Paragraph texts with the number and raw heading of their h2 section.

    A paragraph belongs to the section of the nearest h2 before it (section 0
    before the first).  The h2 count before each paragraph is a prefix sum
    over the page's own pieces, computed inside the page's row.
    """
    clean = (pages.where(F.col("html").isNotNull())
             .select("page_id", H.visible_html(F.col("html")).alias("clean")))
    pieces = clean.select("page_id", H.paragraph_chunks(F.col("clean")).alias("chunks"),
                          H.h2_headings(F.col("clean")).alias("headings"))
    h2_counts = F.transform("chunks", lambda c: F.size(F.split(c, H.H2_OPEN, -1)) - 1)
    # Running total of h2 tags up to and including each piece, in one pass.
    start = F.struct(F.array().cast("array<int>").alias("sums"), F.lit(0).alias("total"))
    before = F.aggregate(
        h2_counts, start,
        lambda acc, c: F.struct(F.concat(acc["sums"], F.array(acc["total"] + c)).alias("sums"),
                                (acc["total"] + c).alias("total")),
        lambda acc: acc["sums"])
    staged = pieces.select("page_id", "chunks", "headings", before.alias("before"))
    # Each piece takes its own section's number and heading along, not the page's lists.
    sections = F.transform("before", lambda n: F.struct(
        n.alias("section_no"), F.when(n > 0, F.get("headings", n - 1)).alias("heading_raw")))
    # The section of piece i is the one that holds at the end of piece i - 1.
    following = F.concat(F.slice(sections, 1, 1), sections)
    paras = (staged.select("page_id", F.posexplode(F.arrays_zip(
                 F.col("chunks").alias("chunk"), following.alias("section"))).alias("idx", "piece"))
             .where((F.col("idx") >= 1 + skip) & F.col("piece.chunk").isNotNull())
             .select("page_id", "piece.section.section_no", "piece.section.heading_raw",
                     H.paragraph_markup_text(F.col("piece.chunk")).alias("raw")))
    return paras.select("page_id", F.col("section_no").cast("int").alias("section_no"), "heading_raw",
                        H.decode_references(F.col("raw")).alias("text"))


def section_word_counts(pages: DataFrame, skip: int = 1) -> DataFrame:
    """Occurrences of each word, case kept, in each h2 section of each page."""
    words = section_paragraphs(pages, skip).select(
        "page_id", "section_no", F.explode(letter_words(F.col("text"))).alias("word"))
    return words.groupBy("page_id", "section_no", "word").agg(F.count(F.lit(1)).alias("n"))


def section_small_word_distribution(pages: DataFrame, skip: int = 1) -> DataFrame:
    """Distribution of the small words within each h2 section of each page."""
    paras = section_paragraphs(pages, skip).select(
        "page_id", "section_no", "heading_raw", letter_words(F.col("text"), lower=True).alias("tokens"))
    counts = paras.groupBy("page_id", "section_no", "heading_raw").agg(*[
        F.sum(F.size(F.filter("tokens", _equals(s)))).alias(s) for s in SMALL_WORDS])
    total = sum((F.col(s) for s in SMALL_WORDS[1:]), F.col(SMALL_WORDS[0]))
    stacked = ", ".join(f"'{s}', `{s}`" for s in SMALL_WORDS)
    headed = (counts.withColumn("total", total)
              .withColumn("heading_raw", F.regexp_replace("heading_raw", H.ANY_TAG, ""))
              .withColumn("heading", F.regexp_replace(H.decode_references(F.col("heading_raw")),
                                                      r"(?U)^\s+|\s+\z", "")))
    return (headed
            .select("page_id", "section_no", "heading", "total",
                    F.expr(f"stack({len(SMALL_WORDS)}, {stacked}) as (word, n)"))
            .select("page_id", "section_no", "heading", "word", F.col("n").cast("bigint").alias("n"),
                    F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")).alias("share")))


def word_collocations(paragraphs: DataFrame, least_pairs: int = 5, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words of a paragraph that stand together more often than chance explains.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table; from
    10.83 on, chance is below 0.1 %.
    """
    checkpoint_root(paragraphs.sparkSession)
    tokens = paragraph_tokens(paragraphs)
    neighbours = F.arrays_zip(F.slice("tokens", F.lit(1), F.size("tokens") - 1).alias("first_word"),
                              F.slice("tokens", F.lit(2), F.size("tokens") - 1).alias("second_word"))
    pairs = (tokens.where(F.size("tokens") > 1).select(F.inline(neighbours)).groupBy("first_word", "second_word")
             .agg(F.count(F.lit(1)).alias("n_pair")).checkpoint())
    total = pairs.agg(F.sum("n_pair")).scalar().cast("double")
    first = pairs.groupBy("first_word").agg(F.sum("n_pair").alias("n_first"))
    second = pairs.groupBy("second_word").agg(F.sum("n_pair").alias("n_second"))
    both, one, other, n = F.col("n_pair"), F.col("n_first"), F.col("n_second"), F.col("n")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * n / (row * column))).otherwise(0.0)

    score = 2 * (cell(both, one, other) + cell(one - both, one, n - other) + cell(other - both, n - one, other)
                 + cell(n - one - other + both, n - one, n - other))
    return (pairs.where(both >= least_pairs).join(first, "first_word").join(second, "second_word").withColumn("n", total)
            .where(both * n > one * other).withColumn("score", score).where(F.col("score") >= least_score)
            .select("first_word", "second_word", "n_pair", "n_first", "n_second", "score"))
