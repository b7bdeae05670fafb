"""Regular-expression HTML extraction that runs inside the JVM.

No HTML parser runs per row: the pages are cut with Java regular
expressions (``regexp_replace``, ``split``) which Spark evaluates in the
executors' code-generated stages.  Only character references are decoded in
Python, with the standard library decoder.

Paragraph rule: every ``<p>`` start tag (any case, with or without
attributes) opens a paragraph that ends at the first later ``</p>``, or before
the next start tag of p, h1-h6, div, table, ul, ol or li, or an end tag of
div, body or html.
"""

from __future__ import annotations

import html as _html
import re

from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

from cinelex.session import ship_package

# Script and style elements and comments, matched left to right in one pass.
# The rest of a tag after its name: attributes, whose quoted values (after '=') may
# hold '>'.  Possessive, so a stray '<' before a long text neither backtracks nor recurses.
_ATTRS = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
HIDDEN = (r"(?is)<!--.*?-->|<script\b" + _ATTRS + r".*?</script\s*>|<style\b" + _ATTRS
          + r".*?</style\s*>")
DOCTYPE = r"(?i)<!doctype[^>]*>"
P_OPEN = r"(?i)<p(?=[\s>/])" + _ATTRS
# Everything from the first tag that closes an open paragraph to the end.
P_REST = (r"(?is)(?:</p\s*>|<(?:p|h[1-6]|div|table|ul|ol|li)(?=[\s>/])|"
          r"</(?:div|body|html)\s*>).*\z")
H2_OPEN = r"(?i)<h2(?=[\s>/])" + _ATTRS
H2_TEXT = r"(?is)^(.*?)(?:</h2\s*>|\z)"
ANY_TAG = r"<[a-zA-Z/!?]" + _ATTRS
# Every tag; group 1 is the name of one whose text is a separate block.
MARKED_TAG = (r"(?i)<(?:/?(p|br|div|h[1-6]|li|ul|ol|table|tr|td|th|title|head|body|html)(?=[\s>/])"
              r"|[a-z/!?])" + _ATTRS)

A_TAG = r"(?i)^<a[\s/>]"
# Group 1 is the value of the first href attribute of a tag, quotes included.
HREF = (r"""(?i)^<a(?:[\s/]*+(?!href[\s=/>])[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+"""
        r"""[\s/]*+href\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""")

_TAG_PARTS = re.compile(r"<(/?)([a-zA-Z!?/][^\s/>=]*)(" + _ATTRS + ")", re.ASCII)
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.ASCII)


# Rows reach a plain function a hundred at a time; an Arrow batch would hold the texts of 10,000 pages.
@F.udf(StringType(), useArrow=False)
def _decode(text: str | None) -> str | None:
    return None if text is None else _html.unescape(text)


def decode_references(text: Column) -> Column:
    """Decode named, decimal and hex character references (``&amp;``, ``&#160;``).

    Spark has no built-in decoder, so this one step runs the standard-library
    decoder in Python.  Only strings holding ``&`` are sent to Python;
    the others cross as NULL and keep their JVM-side value.  ``text`` should be
    a column reference: it is read twice.
    """
    ship_package()
    return F.coalesce(_decode(F.when(F.instr(text, "&") > 0, text)), text)


def _cut_after_last(text: Column, mark: str) -> tuple[Column, Column]:
    """``text`` up to its last ``mark``, and the rest (all of it without one)."""
    rest = F.substring_index(text, mark, -1)
    return F.left(text, F.length(text) - F.length(rest)), rest


def visible_html(html: Column) -> Column:
    """The page without script and style elements and comments.

    A comment that never ends is none.  Its start gets a reference for one of its
    dashes, so that no search for an end runs through the rest of the page again and again.
    """
    ended, rest = _cut_after_last(html, "-->")
    return F.regexp_replace(F.concat(ended, F.replace(rest, F.lit("<!--"), F.lit("<!-&#45;"))), HIDDEN, "")


def _closed_tags(markup: Column) -> Column:
    """``markup`` with every '<' after its last '>' as a reference: no tag can start there."""
    closed, rest = _cut_after_last(markup, ">")
    return F.concat(closed, F.replace(rest, F.lit("<"), F.lit("&lt;")))


def _has_id(attributes: str, wanted: str) -> bool:
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id":
            return _html.unescape(value[1:-1] if value[:1] in ("'", '"') else value) == wanted
    return False


def _first_div(page: str, wanted: str) -> str | None:
    start, depth = None, 0
    for tag in _TAG_PARTS.finditer(page):
        closing, name, attributes = tag.groups()
        if name.lower() != "div":
            continue
        if start is not None:
            depth += -1 if closing else 1
            if depth == 0:
                return page[start:tag.start()]
        elif not closing and _has_id(attributes, wanted):
            start, depth = tag.end(), 1
    return None if start is None else page[start:]


def div_content(clean_html: Column, block_id: str) -> Column:
    """Markup inside the first div with this id, nested divs included; NULL without one.

    A div that is never closed runs to the end of the page.  Regular expressions
    cannot pair nested tags, so a scan of the tags runs in Python.
    """
    @F.udf(StringType(), useArrow=False)
    def content(page: str | None) -> str | None:
        return None if page is None else _first_div(page, block_id)

    ship_package()
    return content(clean_html)


def paragraph_chunks(clean_html: Column) -> Column:
    """Pieces of the page split at ``<p>`` start tags; piece 0 precedes the first."""
    closed, rest = _cut_after_last(clean_html, ">")
    pieces = F.split(closed, P_OPEN, -1)
    return F.concat(F.slice(pieces, F.lit(1), F.size(pieces) - 1), F.array(F.concat(F.element_at(pieces, -1), rest)))


def paragraph_markup_text(chunk: Column) -> Column:
    """Text of a paragraph from the piece following its start tag, references not yet decoded."""
    return F.regexp_replace(_closed_tags(F.regexp_replace(chunk, P_REST, "")), ANY_TAG, "")


def page_markup_text(html: Column) -> Column:
    """All text of a page (block tags become spaces, other tags vanish), references not yet decoded."""
    no_hidden = F.regexp_replace(visible_html(html), DOCTYPE, "")
    # One pass finds all tags, so none can swallow another; each leaves a mark.
    marked = F.regexp_replace(_closed_tags(no_hidden), MARKED_TAG, "\u0000$1\u0001")
    return F.regexp_replace(F.replace(marked, F.lit("\u0000\u0001"), F.lit("")),
                            "\u0000[^\u0001]*\u0001", " ")


def h2_headings(clean_html: Column) -> Column:
    """Texts of the h2 headings of a page, in order (tags removed, trimmed later)."""
    pieces = F.split(clean_html, H2_OPEN, -1)
    after = F.filter(pieces, lambda p, i: i > 0)
    return F.transform(after, lambda p: F.regexp_extract(p, H2_TEXT, 1))


def link_references(clean_html: Column) -> Column:
    """The href values of all ``<a>`` start tags of a page, in order, references not yet decoded."""
    tags = F.filter(F.regexp_extract_all(clean_html, F.lit(f"({ANY_TAG})")), lambda tag: tag.rlike(A_TAG))
    return F.transform(tags, lambda tag: F.regexp_replace(F.regexp_extract(tag, HREF, 1), r"""^["']|["']$""", ""))
