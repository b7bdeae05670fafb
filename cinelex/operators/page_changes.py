"""What changed on a page between two fetches, paragraph by paragraph."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cinelex.functions import html as H
from cinelex.session import checkpoint_root, ship_package

CHANGES = "array<struct<op:string,text:string>>"


def common_order(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Positions (in old, in new) of the longest list of equal texts that keeps both orders."""
    start = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
    places: dict[str, list[int]] = {}
    for j in range(len(new) - 1, start - 1, -1):
        places.setdefault(new[j], []).append(j)
    # The lowest end in ``new`` of a common list of each length, with the pairs that lead there.
    ends: list[int] = []
    lists: list[tuple] = []
    for i in range(start, len(old)):
        for j in places.get(old[i], ()):
            length = bisect_left(ends, j)
            found = (i, j, lists[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                lists.append(found)
            elif j < ends[length]:
                ends[length], lists[length] = j, found
    pairs, last = [], lists[-1] if lists else None
    while last:
        pairs.append(last[:2])
        last = last[2]
    return [(i, i) for i in range(start)] + pairs[::-1]


def changes(old: list[str], new: list[str]) -> list[dict]:
    """All paragraphs of both versions in order: removed, added, or kept and then listed once."""
    found, i, j = [], 0, 0
    for at_old, at_new in [*common_order(old, new), (len(old), len(new))]:
        found += [{"op": "removed", "text": text} for text in old[i:at_old]]
        found += [{"op": "added", "text": text} for text in new[j:at_new]]
        found += [{"op": "kept", "text": text} for text in new[at_new:at_new + 1]]
        i, j = at_old + 1, at_new + 1
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            old, new = ([unescape(text) for text in row.column(name)[0].as_py() or ()] for name in ("old", "new"))
            found = changes(old, new)
            counts = [sum(change["op"] == op for change in found) for op in ("kept", "added", "removed")]
            yield pa.RecordBatch.from_arrays(
                [row.column("page_id"), row.column("previous_page_id"), *(pa.array([n], pa.int32()) for n in counts),
                 pa.array([found], pa.list_(pa.struct([("op", pa.string()), ("text", pa.string())])))],
                ["page_id", "previous_page_id", "n_kept", "n_added", "n_removed", "changes"])


def page_changes(pages: DataFrame) -> DataFrame:
    """Each fetch with paragraphs compared with the one before of the same url; the first with an empty page.

    ``pages`` holds (page_id, url, fetched_at, html).  Only keys meet in the window that finds the fetch before,
    so a page fetched very often does not bring its texts into one task.
    """
    ship_package(pages.sparkSession)
    checkpoint_root(pages.sparkSession)
    pieces = F.filter(H.paragraph_chunks(F.col("clean")), lambda piece, i: i > 0)
    fetched = (pages.where(F.col("html").isNotNull())
               .select("page_id", "url", "fetched_at", H.visible_html(F.col("html")).alias("clean"))
               .select("page_id", "url", "fetched_at", F.transform(pieces, H.paragraph_markup_text).alias("texts"))
               .where(F.size("texts") > 0).checkpoint())
    before = F.lag("page_id").over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))
    pairs = fetched.select("page_id", before.alias("previous_page_id"))
    return (pairs.join(fetched.select("page_id", F.col("texts").alias("new")), "page_id")
            .join(fetched.select(F.col("page_id").alias("previous_page_id"), F.col("texts").alias("old")), "previous_page_id", "left")
            .select("page_id", "previous_page_id", "old", "new")
            .mapInArrow(_compare, f"page_id long, previous_page_id long, n_kept int, n_added int, n_removed int, changes {CHANGES}"))
