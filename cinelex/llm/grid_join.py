"""Near duplicates among vectors by cosine, as an epsilon grid order join.

Vectors of length one whose cosine is at least c lie within sqrt(2 - 2c) of each
other.  They are projected on the leading principal directions of their dimension, which never
moves two of them apart, and sorted by the grid cell of that width that they fall into.

The sorted sequence is cut into blocks.  Starting from the whole sequence, pairs
of intervals are split into pairs of their parts, and pairs whose bounding boxes
lie too far apart are dropped with all that they contain.  Only the pairs of blocks that are
left are multiplied out.  They travel in stretches of the sequence, of which there is a fixed number
at most, so a block is sent to as many others however many blocks there are.  Equal vectors are one vector with a number of copies, and a pair of
blocks reports sums and one link for each connected vector, never all its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelex.operators.components import smallest_reachable
from cinelex.session import checkpoint_root, ship_package

ALIKE = 0.95
AXES = 6
SAMPLE = 20_000  # vectors that the directions are fitted on; these decide the order, not the result
BLOCK_ROWS = 2048
STRETCHES = 24
SPLIT_BITS = 3  # an interval has 2^3 parts
HOT = 100  # a vector with more than one in HOT of all rows as copies is joined apart
SLACK = 1e-9
PLACED = "id long, copies long, dim int, cell array<int>, place array<double>, unit binary"
BLOCK = f"dim int, {', '.join(f'low{i} double, high{i} double' for i in range(AXES))}, ids binary, copies binary, units binary"
BOX = ["dim", *(f"{end}{i}" for i in range(AXES) for end in ("low", "high"))]


def _usable(vector: str) -> Column:
    return F.expr(f"{vector} is not null and size({vector}) > 0 and exists({vector}, x -> x <> 0) and "
                  f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")


def _units(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimension, rows, vectors scaled to length one) for each dimension in a batch."""
    sizes = vectors.value_lengths().to_numpy()
    for dim in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == dim)
        found = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim)
        found = found / np.abs(found).max(axis=1, keepdims=True)
        yield dim, rows, found / np.sqrt((found**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, number: int) -> dict[int, np.ndarray]:
    """Orthogonal directions of the largest variance for each dimension, from about SAMPLE of ``number`` vectors."""
    share = min(1.0, SAMPLE / max(1, number))
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    sampled = vectors.where(place < share).select("vector").toArrow().column("vector").combine_chunks()
    return {dim: np.linalg.eigh(np.cov(units.T).reshape(dim, dim))[1][:, ::-1][:, :AXES]
            for dim, _, units in _units(sampled) if len(units) > 1}


def _blocks(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of PLACED as blocks of up to ``most`` vectors of one dimension with their bounding box."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        edges = sorted({0, len(dims), *range(0, len(dims), most), *(np.flatnonzero(np.diff(dims)) + 1).tolist()})
        rows = []
        for start, end in zip(edges, edges[1:]):
            part = batch.slice(start, end - start)
            places = part.column("place").flatten().to_numpy().reshape(-1, AXES)
            box = {f"low{i}": low for i, low in enumerate(places.min(axis=0).tolist())}
            box |= {f"high{i}": high for i, high in enumerate(places.max(axis=0).tolist())}
            rows.append({"dim": int(dims[start]), **box, "ids": part.column("id").to_numpy().tobytes(),
                         "copies": part.column("copies").to_numpy().tobytes(),
                         "units": b"".join(part.column("unit").to_pylist())})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("dim", pa.int32()), *((name, pa.float64()) for name in BOX[1:]),
                 *((name, pa.binary()) for name in ("ids", "copies", "units"))]))


def near_blocks(boxes: DataFrame, width: float) -> DataFrame:
    """Pairs (a, b), a <= b, of numbered bounding boxes that may hold vectors within ``width``.

    ``boxes`` has a ``number`` in the order of the sequence; an interval is what
    has the same leading bits of it.  Each level joins only the parts of the pairs that the level above left.
    """
    bits = int(boxes.agg(F.max("number")).first()[0] or 0).bit_length()
    levels = -(-bits // SPLIT_BITS)
    pairs = boxes.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in range(levels - 1, -1, -1):
        shift = level * SPLIT_BITS
        parts = boxes.groupBy(F.shiftright("number", shift).alias("part")).agg(
            F.min("dim").alias("least_dim"), F.max("dim").alias("most_dim"),
            *((F.min if name.startswith("low") else F.max)(name).alias(name) for name in BOX[1:]))
        for end in ("a", "b"):
            pairs = pairs.join(parts.select(
                F.shiftright("part", SPLIT_BITS).alias(end), *(F.col(name).alias(f"{name}_{end}") for name in parts.columns)),
                end)
        gaps = [F.greatest(F.lit(0.0), F.col(f"low{i}_a") - F.col(f"high{i}_b"), F.col(f"low{i}_b") - F.col(f"high{i}_a"))
                for i in range(AXES)]
        pairs = pairs.where((F.col("part_a") <= F.col("part_b")) & (F.col("least_dim_a") <= F.col("most_dim_b"))
                            & (F.col("least_dim_b") <= F.col("most_dim_a"))
                            & (sum(gap * gap for gap in gaps) <= width * width)).select(
            F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    return pairs


def _roots(ends: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """One position for all positions that the links between ``ends`` and ``others`` connect."""
    roots = np.arange(size)
    while (roots[ends] != roots[others]).any():
        lower = np.minimum(roots[ends], roots[others])
        for side in (ends, others):
            np.minimum.at(roots, roots[side], lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compare(alike: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply out pairs of blocks: for each linked vector its links and one that it is connected with."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            blocks = [{number: (np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(copies.as_buffer(), np.int64),
                                np.frombuffer(units.as_buffer(), float))
                       for number, ids, copies, units in zip(held.field("number").to_pylist(), *(
                           held.field(name) for name in ("ids", "copies", "units")))}
                      for held in (row.column(f"blocks_{end}").flatten() for end in ("a", "b"))]
            for pair in row.column("pairs").to_pylist()[0]:
                found = _linked(alike, blocks[0][pair["a"]], blocks[1][pair["b"]], pair["a"] == pair["b"])
                if found:
                    yield found


def _linked(alike: float, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], same: bool) -> pa.RecordBatch | None:
    ids, copies, units = zip(a, b)
    one, other = (part.reshape(len(own), -1) for part, own in zip(units, ids))
    if one.shape[1] != other.shape[1]:
        return None
    linked = one @ other.T >= alike
    if same:
        np.fill_diagonal(linked, False)
    ends, others = np.nonzero(linked)
    if not len(ends):
        return None
    sums = [np.bincount(ends, copies[1][others], len(one)), np.bincount(others, copies[0][ends], len(other))]
    if same:
        names, total = ids[0], sums[0]
    else:
        names, total, others = np.concatenate(ids), np.concatenate(sums), others + len(one)
    at = np.flatnonzero(total)
    roots = _roots(ends, others, len(names))
    return pa.RecordBatch.from_arrays([pa.array(names[at]), pa.array(total[at].astype(np.int64)),
                                       pa.array(names[roots[at]])], ["id", "links", "root"])


def near_duplicates(vectors: DataFrame, alike: float = ALIKE, id_col: str = "vec_id",
                    vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and group of every vector, linked from the cosine ``alike`` on: one row per input row.

    Returns ``id_col``, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest key that links reach.  Keys are integers.
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and only vectors of one dimension meet.  A row without a key links
    like any other but names no group.  A repeated row counts as a further vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    width = float(np.sqrt(2 - 2 * alike)) + SLACK
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    marks = [F.when(_usable("vector"), F.xxhash64(F.lit(seed), "vector")).alias(name)
             for seed, name in enumerate(("high", "low"))]
    members = rows.select("id", *marks).checkpoint()
    classes = (rows.where(_usable("vector")).select("id", "vector", *marks).groupBy("high", "low")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
               .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    axes = spark.sparkContext.broadcast(principal_axes(classes, classes.count()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, at, units in _units(batch.column("vector")) if batch.num_rows else ():
                places = np.zeros((len(at), AXES))
                directions = axes.value.get(dim, np.eye(dim)[:, :AXES])
                places[:, :directions.shape[1]] = units @ directions
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("copies"), pa.array(np.full(len(at), dim, np.int32)),
                     pa.array(np.floor(places / width).astype(np.int32).tolist(), pa.list_(pa.int32())),
                     pa.array(places.tolist(), pa.list_(pa.float64())), pa.array([unit.tobytes() for unit in units])],
                    ["id", "copies", "dim", "cell", "place", "unit"])

    placed = classes.select("id", "copies", "vector").mapInArrow(place, PLACED)
    order = ["dim", "cell", "id"]
    # Row ids hold the partition in their upper 31 bits and the row below; unused bits between them go.
    blocks = (placed.repartitionByRange(STRETCHES, *order).sortWithinPartitions(*order).mapInArrow(partial(_blocks, block_rows), BLOCK)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    bits = int(blocks.agg(F.max(F.col("place").bitwiseAND((1 << 33) - 1))).first()[0] or 0).bit_length()
    blocks = blocks.withColumn("number", F.shiftleft(F.shiftright("place", 33), bits)
                               + F.col("place").bitwiseAND((1 << 33) - 1))
    pairs = near_blocks(blocks.select("number", *BOX), width)
    stretch = partial(F.shiftright, numBits=bits)
    stretches = blocks.groupBy(stretch("number").alias("stretch")).agg(
        F.collect_list(F.struct("number", "ids", "copies", "units")).alias("blocks"))
    pairs = pairs.groupBy(*(stretch(end).alias(f"stretch_{end}") for end in ("a", "b"))).agg(
        F.collect_list(F.struct("a", "b")).alias("pairs"))
    for end in ("a", "b"):
        pairs = pairs.join(stretches.select(F.col("stretch").alias(f"stretch_{end}"), F.col("blocks").alias(f"blocks_{end}")),
                           f"stretch_{end}")
    found = (pairs.select("pairs", "blocks_a", "blocks_b")
             .mapInArrow(partial(_compare, alike), "id long, links long, root long").checkpoint())

    # Groups take the smallest key of their vectors; one vector may have many copies, so classes are labelled.
    roots = smallest_reachable(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = (classes.select("high", "low", "id", "first", "copies").join(links, "id", "left").join(roots, "id", "left")
                .withColumn("label", F.coalesce("label", "id")))
    names = labelled.groupBy("label").agg(F.min("first").alias("component"))
    results = labelled.join(names, "label").select(
        "high", "low", "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component").checkpoint()
    least = members.count() // HOT
    hot = results.where(F.col("copies") > least)  # fewer than HOT rows
    joined = members.join(F.broadcast(hot), ["high", "low"]).unionByName(
        members.join(F.broadcast(hot.select("high", "low")), ["high", "low"], "left_anti")
        .join(results.where(F.col("copies") <= least), ["high", "low"], "left"), allowMissingColumns=True)
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
