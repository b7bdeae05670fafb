"""Byte-level BPE encoding and decoding with a local rank file.

Ids travel as raw little-endian unsigned 32-bit integers in a binary column:
a quarter of the cost of an array column to hash, store or hand to NumPy.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from cinelex.llm.common import key_type, keyed_texts, map_texts

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# No match of the split pattern runs from a visible character into white
# space, or from an ASCII letter into a digit or back, so a cut there changes
# no token.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
PART_CHARS = 1 << 16

# The pattern's white-space branch backtracks once per character and overflows
# its stack on very long runs, so such a run is handed to the merges directly.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def safe_parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """Cut a long text into parts of about ``part_chars`` that encode independently."""
    parts, start = [], 0
    while len(text) - start > part_chars:
        cut = SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        parts.append(text[start:cut.start()])
        start = cut.start()
    parts.append(text[start:])
    return parts


@lru_cache(maxsize=2)
def _encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids of one text, equal to those of ``encoding.encode_ordinary(text)``."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        # Before a visible character the run's last character starts the next match.
        end = run.end() - (run.end() < len(text))
        for part in safe_parts(text[start:run.start()]):
            ids.append(encoding.encode_ordinary(part))
        ids.append(encoding._encode_single_piece(text[run.start():end]))
        start = end
    for part in safe_parts(text[start:]):
        ids.append(encoding.encode_ordinary(part))
    return b"".join(np.array(part, "<u4").tobytes() for part in ids)


def read_ranks(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text; returns ``id_col`` and ``ids`` (binary, one row per input row).

    The rank file is read where this function is called and sent to the tasks.
    Text that spells a special token is ordinary text.  A null or empty text
    has empty ids; bytes that are not UTF-8 are read as U+FFFD; null and
    repeated keys pass through.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def per_slice(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        encoding = _encoding(ranks.value, pattern)
        ids = [encode_text(encoding, text.decode("utf-8", "replace")) for text in texts]
        return pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], [id_col, "ids"])

    return map_texts(keyed_texts(docs, id_col, text_col), per_slice,
                     f"`{id_col}` {key_type(docs, id_col)}, ids binary")


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """The bytes behind ``ids_col``: returns ``id_col``, ``ids`` and ``decoded`` (binary).

    Bytes are returned as they are, since a token may end inside a character.
    Null or empty ids give empty bytes; an id outside the rank file is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def per_slice(keys: pa.Array, rows: list[bytes]) -> pa.RecordBatch:
        encoding = _encoding(ranks.value, SPLIT_PATTERN)
        decoded = [encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in rows]
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(rows, pa.binary()), pa.array(decoded, pa.binary())],
            [id_col, "ids", "decoded"])

    return map_texts(keyed_texts(encoded, id_col, ids_col), per_slice,
                     f"`{id_col}` {key_type(encoded, id_col)}, ids binary, decoded binary")
