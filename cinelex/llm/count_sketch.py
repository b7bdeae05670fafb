"""A count-min sketch that tells which 64-bit keys may occur more than once.

The merged sketch is one bit a cell, in one or more rows.  A key whose cells are all set
may be repeated; one with an unset cell certainly is not.  A sketch that is small for
its input only says "maybe" more often, so the number of cells grows with the text:
32 MB up to 1.3 gigabytes of it, and in proportion from there on.

A second, coarser set of bits marks cells that were hit often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.llm.minimal_hash import mix
from cinelex.session import ship_package

CELLS = 1 << 28  # at least
TEXT_BYTES = 5  # bytes of text to a cell
SEGMENT = 1 << 20
FLUSH_KEYS = 1 << 21
OFTEN = 8  # hits of a cell that count as often
FOLD = 8  # cells that share one mark for it


class Sketch(NamedTuple):
    repeated: np.ndarray
    often: np.ndarray


def _cells(keys: np.ndarray, rows: int, size: int) -> np.ndarray:
    """The cell of every key in each row, numbered through all rows."""
    width = size // rows
    return np.concatenate([(mix(keys, row) % np.uint64(width)).astype(np.int64) + row * width
                           for row in range(rows)])


def _partial(keys: list[np.ndarray], rows: int, size: int) -> pa.RecordBatch:
    """One sketch of many keys, as the cells that were hit, twice where hit more than once.

    Each is written as its distance from the one before: 255 for every full 255, then the rest.
    """
    cells, counts = np.unique(_cells(np.concatenate(keys), rows, size), return_counts=True)
    cells = np.repeat(cells, np.minimum(counts, 2))
    segments, starts = np.unique(cells // SEGMENT, return_index=True)
    steps = np.diff(cells, prepend=0)
    steps[starts] = cells[starts] % SEGMENT
    ends = np.cumsum(steps // 255 + 1)
    codes = np.full(ends[-1], 255, np.uint8)
    codes[ends - 1] = steps % 255
    parts = np.split(codes, ends[starts[1:] - 1])
    return pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())],
        ["segment", "cells"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sketches of each segment of this partition."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, codes in zip(batch.column("segment").to_pylist(), batch.column("cells")):
            count = counts.setdefault(segment, np.zeros(SEGMENT, np.uint8))
            codes = np.frombuffer(codes.as_py(), np.uint8)
            cells = np.cumsum(codes, dtype=np.int64)[codes < 255]
            again = np.r_[False, cells[1:] == cells[:-1]]
            for hit in (cells[~again], cells[again]):
                count[hit] = np.minimum(count[hit] + 1, OFTEN)
    for segment, count in counts.items():
        often = (count >= OFTEN).reshape(-1, FOLD).any(axis=1)
        yield pa.RecordBatch.from_pylist(
            [{"segment": segment, "repeated": np.packbits(count > 1).tobytes(), "often": np.packbits(often).tobytes()}],
            pa.schema([("segment", pa.int32()), ("repeated", pa.binary()), ("often", pa.binary())]))


def repeated_cells(texts: DataFrame, keys_of: Callable[[bytes], np.ndarray],
                   rows: int = 2) -> Sketch:
    """Sketch the keys of all ``texts`` (column ``text``): a bit for every cell hit twice.

    More rows mistake fewer keys as long as most cells are free, and cost as much more traffic.
    """
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    size = max(CELLS, -(-length // TEXT_BYTES // SEGMENT) * SEGMENT)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for batch in batches:
            for text in batch.column("text"):
                keys.append(keys_of(text.as_py()))
                held += len(keys[-1])
                if held >= FLUSH_KEYS:
                    yield _partial(keys, rows, size)
                    keys, held = [], 0
        if held:
            yield _partial(keys, rows, size)

    ship_package(texts.sparkSession)
    parts = texts.select("text").mapInArrow(sketch, "segment int, cells binary")
    merged = parts.repartition("segment").mapInArrow(_merge, "segment int, repeated binary, often binary")
    found = Sketch(np.zeros(size // 8, np.uint8), np.zeros(size // FOLD // 8, np.uint8))
    for row in merged.toLocalIterator():
        for bits, part in zip(found, (row.repeated, row.often)):
            bits[row.segment * len(part):(row.segment + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return found


def _marked(bits: np.ndarray, cells: np.ndarray, rows: int) -> np.ndarray:
    return ((bits[cells // 8] >> (7 - cells % 8).astype(np.uint8)) & 1).astype(bool).reshape(rows, -1).all(axis=0)


def maybe_repeated(sketch: Sketch, keys: np.ndarray, rows: int = 2) -> np.ndarray:
    """Whether each key may occur more than once in what was sketched."""
    return _marked(sketch.repeated, _cells(keys, rows, len(sketch.repeated) * 8), rows)


def maybe_often(sketch: Sketch, keys: np.ndarray, rows: int = 2) -> np.ndarray:
    """Whether each key may occur in many places of what was sketched."""
    return _marked(sketch.often, _cells(keys, rows, len(sketch.repeated) * 8) // FOLD, rows)
