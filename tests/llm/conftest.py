"""Small invented tables shared by the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

# Invented for the tests: nulls, blanks, repeated rows, odd white space and long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two  three\n\nfour\tfive", "one", " leading and trailing ",
    "naïve café 東京 🙂 don't we'll 12ab34", "x" * 5000, " " * 9000 + "end", "word   \x1c mark\x85",
    "<|endoftext|> is text", "a b c d e f g h " * 2000,
]


@pytest.fixture()
def odd_documents(spark):
    """Documents with odd texts, a repeated row, a null key and columns with clashing names."""
    rows = [(i, text, "ids", 7) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no key", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
