"""Quality rules: counts that any text can fail, and a perplexity band per language.

A text that a language's spelling model finds far more surprising than most is
noise, code or another language; one far less surprising repeats a few common
words.  The band of each language reaches from a fraction to a multiple of its
median perplexity, so no set share of the texts has to fail.  The models learn
from noise as well, so texts full of symbols fail by a rule of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.llm.common import key_type, keyed_texts
from cinelex.llm.repeated_passages import run_hashes, word_hashes
from cinelex.llm.spelling_model import SYMBOLS_EACH, score_texts
from cinelex.session import WorkTables

SPACES = " \t\n\r\x0b\x0c"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
REPEAT_WORDS = 3
MOST_SYMBOLS = 0.2  # for each word
BELOW, ABOVE = 0.6, 2.2  # perplexity as a multiple of the language's median

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of REPEAT_WORDS words that the text holds more than once."""
    if len(words) <= REPEAT_WORDS:
        return 0
    runs = run_hashes(word_hashes(words), REPEAT_WORDS)[:, 0]
    _, same, counts = np.unique(runs, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for at in range(REPEAT_WORDS):
        inside[at:at + len(runs)] |= counts[same] > 1
    return int(inside.sum())


def text_stats(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The counts named in STATS."""
    characters = text.decode("utf-8", "replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(characters) - sum(map(characters.count, SPACES)),
            sum(map(text.count, SYMBOLS_EACH)), len(lines) - len(set(lines)),
            repeated_words(words))


def assess(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           lang_col: str = "lang") -> DataFrame:
    """Counts, perplexity and verdict of every text: one row per input row.

    Returns ``id_col``, the counts of STATS, ``log_perplexity`` (per character;
    null without words), ``base_failed`` and ``kept``.  A null text has no
    words and fails.  Texts without a language form one of their own.
    """
    spark, kind = docs.sparkSession, key_type(docs, id_col)
    texts = keyed_texts(docs.withColumn("__key", F.struct(F.col(id_col).alias("id"), F.coalesce(
        F.col(lang_col).cast("string"), F.lit("")).alias("lang"))), "__key", text_col).select(
        F.col("key.id").alias("key"), F.col("key.lang").alias("lang"), "text")

    def score(part: pa.RecordBatch, surprises: np.ndarray) -> pa.RecordBatch:
        stats = [text_stats(text.as_py(), text.as_py().split()) for text in part.column("text")]
        # Per character, the end of each word counting as one.
        perplexity = [surprise / (n_words + word_chars) if n_words else None
                      for surprise, (n_words, word_chars, *_) in zip(surprises.tolist(), stats)]
        return pa.RecordBatch.from_arrays(
            [part.column("key"), part.column("lang"), *(pa.array(column, pa.int64()) for column in zip(*stats)),
             pa.array(perplexity, pa.float64())], ["key", "lang", *STATS, "log_perplexity"])

    work = WorkTables(spark, "spelling-model")
    scored = score_texts(texts, score, f"key {kind}, lang string, {' long, '.join(STATS)} long, "
                                     "log_perplexity double", work)
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    judged = WorkTables(spark, "quality-verdicts").keep(scored.withColumn("base_failed", failed))
    work.drop()
    noisy = F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words")
    # One row for each language.
    bands = judged.where(~F.col("base_failed") & ~noisy).groupBy("lang").agg(
        F.percentile_approx("log_perplexity", 0.5).alias("median"))
    inside = F.exp(F.col("log_perplexity") - F.col("median")).between(BELOW, ABOVE)
    return judged.join(F.broadcast(bands), "lang", "left").select(
        F.col("key").alias(id_col), *STATS, "log_perplexity", "base_failed",
        (~F.col("base_failed") & ~noisy & F.coalesce(inside, F.lit(False))).alias("kept"))
