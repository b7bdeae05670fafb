"""Near duplicates among vectors against comparing all of them."""

from __future__ import annotations

import numpy as np
import pytest

from cinelex.llm import grid_join
from cinelex.llm.grid_join import near_duplicates
from cinelex.llm.queries import near_duplicate_vectors


def brute_force(rows, alike=0.95):
    """(key, links, component) by plain comparison; rows are (key, vector)."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i in range(len(rows))}
    for dim in {len(rows[i][1]) for i in usable}:
        at = np.array([i for i in usable if len(rows[i][1]) == dim])
        vectors = np.array([rows[i][1] for i in at], float)
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for a, b in zip(*np.nonzero(units @ units.T >= alike)):
            if a != b:
                links[at[a]].add(at[b])
    found = []
    for i, (key, _) in enumerate(rows):
        seen, stack = {i}, [i]
        while stack:
            new = links[stack.pop()] - seen
            seen |= new
            stack += new
        keys = [rows[j][0] for j in seen if rows[j][0] is not None]
        found.append((key, len(links[i]), None if key is None else min(keys)))
    return sorted(found, key=repr)


def check(spark, rows, alike, block_rows):
    table = spark.createDataFrame([(key, vector, "x") for key, vector in rows],
                                  "vec_id long, embedding array<double>, links string")
    got = near_duplicates(table, alike, block_rows=block_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, alike)


@pytest.mark.parametrize("alike, block_rows", [(0.95, 16), (0.95, 2048), (0.8, 64)])
def test_chains_copies_and_scales(spark, alike, block_rows):
    random = np.random.default_rng(11)
    # Invented: points along arcs make long chains; some vectors are copied, some only longer.
    angles = random.uniform(0, 6.28, 400)
    arcs = np.c_[np.cos(angles), np.sin(angles), random.normal(size=(400, 10)) * 0.05]
    noise = random.normal(size=(600, 12))
    vectors = [row.tolist() for row in np.r_[arcs, noise]]
    vectors += [vectors[3]] * 300 + [(np.array(vectors[500]) * 3.7).tolist()] * 2
    check(spark, [(7 * i % 1303, vector) for i, vector in enumerate(vectors)], alike, block_rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]),
            (8, [1e-200, 0.0]), (9, [1e200, 1e190]), (10, [5.0]), (11, [-5.0]), (12, [0.5]), (None, [0.0, 2.0]),
            (13, [-0.0, 1.0]), (14, [0.0, 1.0]), (14, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(row.vec_id, row.n_links, row.component_id) for row in near_duplicates(table).collect()}
    assert found == {*((i, 0, i) for i in (1, 2, 3, 4, 5, 6, 11)), *((i, 2, 7) for i in (7, 8, 9)), (10, 1, 10), (12, 1, 10),
                     (None, 3, None), (13, 3, 13), (14, 3, 13)}
    assert near_duplicates(table.limit(0)).count() == 0


def test_intervals_drop_distant_blocks(spark):
    places = [(i, 1 if i < 90 else 2, float(i % 30)) for i in range(120)]
    boxes = spark.createDataFrame([(number, dim, *[x, x + 0.5] * grid_join.AXES) for number, dim, x in places],
                                  ["number", *grid_join.BOX])
    got = sorted(map(tuple, grid_join.near_blocks(boxes, 0.6).collect()))
    reach = 0.6 / grid_join.AXES**0.5 + 0.5
    assert got == [(a, b) for a, dim, x in places for b, other, y in places
                   if a <= b and dim == other and abs(x - y) <= reach]


def test_all_embeddings(spark, sf001):
    rows = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = near_duplicate_vectors(spark, sf001)
    assert sorted((tuple(row)[:3] for row in got.collect()), key=repr) == brute_force(rows)


def test_many_blocks_travel_in_few_rows(spark, monkeypatch):
    compare, rows = grid_join._compare, spark.sparkContext.accumulator(0)

    def counted(alike, batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield from compare(alike, iter([batch]))

    monkeypatch.setattr(grid_join, "_compare", counted)
    vectors = np.random.default_rng(4).normal(size=(1500, 4))
    data = [(key, vector.tolist()) for key, vector in enumerate(vectors)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {tuple(row) for row in near_duplicates(table, block_rows=10).collect()}
    assert got == set(brute_force(data))
    # A checkpoint may compute its rows twice.
    assert 0 < rows.value <= grid_join.STRETCHES * (grid_join.STRETCHES + 1)
