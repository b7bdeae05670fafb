"""Find secrets in text: known shapes, and strings that do not compress.

Three patterns find assigned, access-key and hexadecimal secrets.  Beyond
these, a string near a word such as "key" or "auth" is reported when it is new
to a compressor that already knows the text around it and common identifiers:
names and prose repeat what surrounds them, random keys do not.  Other copies of
the string itself do not count as known, and the bytes that it adds are compared
with those of a random string of its length and alphabet.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.llm.common import key_type, keyed_texts, map_texts
from cinelex.session import ship_package

# In this order at equal starts.
KINDS = ["assign", "access", "hex", "novel"]

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_CHARS = 12

# Strings that may be keys; they must also hold a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{20,}")
CANDIDATE_CHARS = 20
# Names before a value; "=" at the end of a string is padding.
NAMES = re.compile(r"(?:[A-Za-z_.-][A-Za-z0-9_.-]*=+(?=[^=]))+")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
SENSITIVE = re.compile(r"(?ai)key|secret|token|passw|passphrase|credential|bearer|auth|private|"
                       r"signature|login")
CONTEXT_CHARS = 48
# Between the lines of a key that is broken over several, quoted or escaped ones too.
BREAK = r"""(?:["'+,;\\\x20\t]*\r?\n["'>#*\s]*|["']?\\(?:r\\)?(?=n))"""
LINE_BREAK = re.compile(BREAK)
# The last line of a key block, if too short for a candidate: padded or before an end mark.
TAIL = re.compile(BREAK + r"(?:[A-Za-z0-9+/]{1,18}={1,2}(?![A-Za-z0-9+/_=.-])"
                  r"|[A-Za-z0-9+/]{1,19}(?=" + BREAK + r"n?(?:=[A-Za-z0-9+/]{4}" + BREAK + r"n?)?-----END))")
SURROUNDING_CHARS = 2048
ALPHABETS = [digits + "ABCDEF", digits + "abcdef", digits + ascii_uppercase, digits + ascii_lowercase,
             digits + ascii_letters]

# Words that code and configuration use in names, priming the compressor.
IDENTIFIERS = (
    "access account address api application archive array authorization backup base64 binary "
    "bucket buffer build callback certificate channel class client cluster column config connection "
    "const container content context cookie count customer database dataset default delete device "
    "directory document domain download email enable encoding endpoint environment error event "
    "export false field file filter folder format function global group handler header hostname "
    "http https image import index input instance integer interface internal invalid item json "
    "label language length level library license local location logger login master message "
    "metadata method model module network number object offset option order output package "
    "parameter parent password path payload permission pipeline platform policy prefix private "
    "process production profile project property protocol provider public query queue record "
    "region registry release remote report repository request resource response result return "
    "schema script secret section security select server service session setting signature "
    "source staging static status storage string subject suffix summary system table target "
    "template test timeout timestamp title token transaction true type undefined update upload "
    "user username value variable version warning window worker workspace 0123456789 "
    "2020 2021 2022 2023 2024 2025 2026 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()


def new_bytes(string: str, before: str, after: str) -> int:
    """Compressed bytes that ``string`` adds to its surroundings and the identifiers."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + after.encode() + before.encode(),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)
    return len(compressor.compress(string.encode())) - len(compressor.compress(b""))


def _surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """The text before and after a string, with other copies of the string blanked out."""
    string, reach = text[start:end], SURROUNDING_CHARS + end - start  # holds copies on the edge whole
    before, after = (part.replace(string, "\n" * len(string))
                     for part in (text[max(0, start - reach):start], text[end:end + reach]))
    return before[-SURROUNDING_CHARS:], after[:SURROUNDING_CHARS]


@lru_cache(maxsize=4096)
def _random_bytes(alphabet: str, length: int) -> int:
    """Compressed bytes that a random string adds, at most its length."""
    return min(length, new_bytes("".join(random.Random(length).choices(alphabet, k=length)), "", ""))


def _alphabet(string: str) -> str:
    """The smallest usual alphabet of keys that has all characters of ``string``."""
    used = set(string.rstrip("="))
    return next((letters for letters in ALPHABETS if used <= set(letters)),
                ALPHABETS[-1] + "".join(sorted(used - set(ALPHABETS[-1]))))


def find_spans(text: str, novelty: float = 0.9) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive.

    ``novelty`` is the least size of a compressed string, as a share of that of a
    random one.  Strings that overlap a pattern's match are not reported again.
    """
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text)
             if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += list(_novel(text, novelty, [(start, end) for _, start, end in found]))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start of its context, start, end) of every string that may be a key.

    Of ``NAME=value`` only the value is one, and the name belongs to its context.
    """
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        context = max(0, start - CONTEXT_CHARS)
        names = NAMES.match(match[0])
        if names and len(match[0]) - names.end() >= CANDIDATE_CHARS:
            start += names.end()
        yield context, start, end


def _novel(text: str, novelty: float, taken: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    before = None  # end of the last string near a sensitive word; the next line shares its context
    for context, start, end in _candidates(text):
        string = text[start:end]
        line_break = before is not None and LINE_BREAK.match(text, before)
        if not (line_break and line_break.end() == start or SENSITIVE.search(text, context, start)):
            continue
        before = end
        if not (DIGIT.search(string) and LETTER.search(string)):
            continue
        if any(start < other_end and other_start < end for other_start, other_end in taken):
            continue
        added = new_bytes(string, *_surroundings(text, start, end))
        if added >= novelty * _random_bytes(_alphabet(string), len(string)):
            yield "novel", start, end
            if tail := TAIL.match(text, end):
                yield "novel", LINE_BREAK.match(text, end).end(), tail.end()


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         novelty: float = 0.9) -> DataFrame:
    """Secrets of every text: returns ``id_col`` and ``spans``, one row per input row.

    ``spans`` is an array of (kind, start, end) in code points.  Null and empty
    texts have an empty array; null and repeated keys pass through.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def per_slice(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        spans = [[dict(zip(("kind", "start", "end"), span))
                  for span in find_spans(text.decode("utf-8", "replace"), novelty)] for text in texts]
        return pa.RecordBatch.from_arrays([keys, pa.array(spans, kind)], [id_col, "spans"])

    return map_texts(keyed_texts(docs, id_col, text_col), per_slice,
                     f"`{id_col}` {key_type(docs, id_col)}, "
                     "spans array<struct<kind:string,start:int,end:int>>")


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]",
           novelty: float = 0.9) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; null stays null."""
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _without(text, mark, novelty), na_action="ignore")

    ship_package(docs.sparkSession)
    return docs.withColumn(text_col, F.pandas_udf(clean, "string")(text_col))


def _without(text: str, mark: str, novelty: float) -> str:
    parts, at = [], 0
    for _, start, end in find_spans(text, novelty):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], mark]
        at = end
    return "".join([*parts, text[at:]])
