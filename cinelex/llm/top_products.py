"""Exact top-k search by inner product over vectors bucketed by length.

Vectors are sorted by norm and cut into blocks, so a block holds vectors of
nearly equal length.  One pass over the longest vectors gives every query a
score that its k-th result must reach.  Divided by the query's and a block's
norm this is a least cosine, which decides how the query meets the block: not
at all if no vector there is long enough, through its strongest coordinates if
the cosine is high, and else by length alone.  What is left is multiplied out.

Query blocks meet vector blocks in lanes: each vector block lies in one lane
and each query block visits all lanes, so no task needs all of either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelex.session import checkpoint_root, ship_package

BLOCK_ROWS = 2048
LANES = 32
HIGH_COSINE = 0.5
COORDINATES = 3
BLOCK = "dim int, norm double, ids binary, vectors binary"
SLACK = 1e-9  # relative; norms are rounded, products are not


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (id, vector, norm) as blocks of at most BLOCK_ROWS equally long vectors."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        dims = batch.column("vector").value_lengths().to_numpy()
        edges = {0, len(ids), *range(0, len(ids), BLOCK_ROWS), *(np.flatnonzero(np.diff(dims)) + 1).tolist()}
        edges = sorted(edges)
        rows = [{"dim": int(dims[a]), "norm": batch.column("norm")[a].as_py(), "ids": ids[a:b].tobytes(),
                 "vectors": batch.column("vector").slice(a, b - a).flatten().to_numpy().tobytes()}
                for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("dim", pa.int32()), ("norm", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def _blocks(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<long>").alias("vector"))
            .where("id is not null and vector is not null and forall(vector, x -> x is not null)"
                   " and size(vector) > 0")
            .withColumn("norm", F.sqrt(square)).withColumn("dim", F.size("vector")))
    order = ["dim", F.desc("norm"), "id"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("id", "vector", "norm").mapInArrow(_pack, BLOCK))


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    return ids, np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(len(ids), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where that is exact too."""
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)), np.int64)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < 1 << 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores but the query's own, ties to the smaller id."""
    at = np.flatnonzero(ids != own)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _candidates(query: np.ndarray, norm: float, floor: float, units: np.ndarray,
                norms: np.ndarray) -> np.ndarray | slice:
    """Vectors of a block (by descending norm) that can reach ``floor`` with this query."""
    if norm == 0 or floor <= 0:
        return slice(None)
    cosine = floor / (norm * norms[0]) * (1 - SLACK) if norms[0] else 2.0
    if cosine > 1:
        return slice(0)
    if cosine < HIGH_COSINE:
        return slice(np.searchsorted(-norms, -floor / norm * (1 - SLACK), side="right"))
    unit, possible = query / norm, np.ones(len(units), bool)
    for at in np.argsort(-np.abs(unit))[:COORDINATES]:
        reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[at]**2))) + SLACK
        possible &= np.abs(units[:, at] - unit[at] * cosine) <= reach + (1 - cosine) * abs(unit[at])
    return np.flatnonzero(possible)


def top_k(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """The k vectors with the highest inner product for every query, its own id left out.

    Both tables hold an integer id and an array of integers.  Returns
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; fewer rows where
    there are fewer vectors; ties go to the smaller id.  Rows without an id or
    with a null or empty vector or component take no part, and only vectors of
    the same dimension meet.  A repeated id counts as often as it occurs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    blocks = _blocks(vectors, id_col, vector_col).checkpoint()
    longest = blocks.groupBy("dim").agg(F.max_by(F.struct("ids", "vectors"), "norm").alias("first"))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            (own, wanted), (ids, longest_vectors) = _unpack(row), _unpack(row, "first_")
            scores = _products(wanted, longest_vectors)
            least = np.full(len(own), -np.inf)
            for i, query_id in enumerate(own):
                best = _best(scores[i], ids, query_id, k)
                if len(best) == k:
                    least[i] = scores[i][best[-1]]
            norms = np.sqrt((wanted.astype(float)**2).sum(axis=1))
            needed = np.where((norms > 0) & (least > 0), least / np.where(norms > 0, norms, 1), 0)
            yield pa.RecordBatch.from_pylist([{
                "dim": row["dim"], "ids": row["ids"], "vectors": row["vectors"],
                "floors": least.tobytes(), "least_norm": float(needed.min()) * (1 - SLACK)}])

    # One block for each dimension that occurs: the only table sent to every task.
    asked = (_blocks(queries, id_col, vector_col).join(F.broadcast(longest), "dim")
             .select("dim", "ids", "vectors", F.col("first.ids").alias("first_ids"),
                     F.col("first.vectors").alias("first_vectors"))
             .mapInArrow(floors, "dim long, ids binary, vectors binary, floors binary, least_norm double")
             .checkpoint())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            (own, wanted), (ids, rows) = _unpack(row, "query_"), _unpack(row)
            least = np.frombuffer(row["floors"])
            norms = np.sqrt((rows.astype(float)**2).sum(axis=1))
            units = rows / np.where(norms > 0, norms, 1)[:, None]
            query_norms = np.sqrt((wanted.astype(float)**2).sum(axis=1))
            found = []
            for i, query_id in enumerate(own):
                at = _candidates(wanted[i], query_norms[i], least[i], units, norms)
                scores = _products(wanted[i:i + 1], rows[at])[0]
                best = _best(scores, ids[at], query_id, k)
                best = best[scores[best] >= least[i]]
                found.append((np.full(len(best), query_id), ids[at][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                             ["query_id", id_col, "score"])

    lane = F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int")
    visits = asked.select("dim", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"),
                          F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                          "floors", "least_norm")
    meetings = (blocks.withColumn("lane", lane).join(visits, ["dim", "lane"])
                .where(F.col("norm") >= F.col("least_norm"))
                .select("ids", "vectors", "query_ids", "query_vectors", "floors"))
    products = meetings.mapInArrow(multiply, f"query_id long, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (products.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
