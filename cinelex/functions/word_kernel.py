"""Vectorised word distances for the nearest-centre step of string k-means.

Assigning every vocabulary word to the nearest of K centres costs
vocabulary × K distances per round, more than Spark's higher-order
functions handle quickly.  This kernel runs inside ``mapInPandas`` tasks: a
batch of words is grouped by length into code-point matrices and compared
with all centres of one length at a time in NumPy.

The distances match ``cinelex.functions.distances`` (which the tests use as
the reference): ``sliding`` is the mean mismatch count over all placements
of the shorter word in the longer, ``legacy`` the running halving over all
but the last placement, ``best`` the length difference plus the fewest
mismatches.  Words must be non-empty.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

KINDS = ("sliding", "legacy", "best")

# Upper bound on the boolean comparison cube per NumPy call (elements).
_CUBE = 1 << 22


def code_point_matrix(words: list[str]) -> np.ndarray:
    """Equal-length words as a (n, length) matrix of code points."""
    length = len(words[0])
    if length == 0:
        return np.zeros((len(words), 0), dtype=np.uint32)
    buf = "".join(words).encode("utf-32-le")
    return np.frombuffer(buf, dtype=np.uint32).reshape(len(words), length)


def _mismatches(words: np.ndarray, centres: np.ndarray, offset: int) -> np.ndarray:
    """(n, m) mismatch counts with the shorter side placed at ``offset`` in the longer."""
    lw, lc = words.shape[1], centres.shape[1]
    if lw >= lc:
        a, b = words[:, None, offset:offset + lc], centres[None, :, :]
    else:
        a, b = words[:, None, :], centres[None, :, offset:offset + lw]
    return (a != b).sum(axis=2, dtype=np.int32)


def block_distances(words: np.ndarray, centres: np.ndarray, kind: str) -> np.ndarray:
    """(n, m) distances between equal-length words and equal-length centres."""
    lw, lc = words.shape[1], centres.shape[1]
    d = abs(lw - lc)
    if d == 0:
        return _mismatches(words, centres, 0).astype(np.float64)
    if kind == "sliding":
        total = np.zeros((words.shape[0], centres.shape[0]), dtype=np.int64)
        for i in range(d + 1):
            total += _mismatches(words, centres, i)
        return total / float(d + 1)
    if kind == "legacy":
        acc = np.zeros((words.shape[0], centres.shape[0]), dtype=np.int64)
        for i in range(d):
            acc = (acc + _mismatches(words, centres, i)) // 2
        return acc.astype(np.float64)
    if kind == "best":
        best = None
        for i in range(d + 1):
            h = _mismatches(words, centres, i)
            best = h if best is None else np.minimum(best, h)
        return (best + d).astype(np.float64)
    raise ValueError(f"unknown distance {kind!r}")


def _by_length(items: list[str]) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = defaultdict(list)
    for i, w in enumerate(items):
        groups[len(w)].append(i)
    return groups


def nearest(words: list[str], centres: list[str], kind: str = "sliding") -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre for each word (ties to the lowest index) and its distance."""
    n = len(words)
    best_id = np.full(n, -1, dtype=np.int64)
    best_d = np.full(n, np.inf)
    centre_groups = [(np.asarray(ids, dtype=np.int64), code_point_matrix([centres[i] for i in ids]))
                     for _, ids in sorted(_by_length(centres).items())]
    for _, w_ids in _by_length(words).items():
        w_idx = np.asarray(w_ids, dtype=np.int64)
        w_mat = code_point_matrix([words[i] for i in w_ids])
        for c_idx, c_mat in centre_groups:
            per_row = max(1, c_mat.shape[0] * max(1, min(w_mat.shape[1], c_mat.shape[1])))
            step = max(1, _CUBE // per_row)
            for start in range(0, len(w_idx), step):
                rows = w_idx[start:start + step]
                dist = block_distances(w_mat[start:start + step], c_mat, kind)
                j = dist.argmin(axis=1)
                cand_d = dist[np.arange(len(rows)), j]
                cand_id = c_idx[j]
                cur_d, cur_id = best_d[rows], best_id[rows]
                better = (cand_d < cur_d) | ((cand_d == cur_d) & (cand_id < cur_id))
                best_d[rows] = np.where(better, cand_d, cur_d)
                best_id[rows] = np.where(better, cand_id, cur_id)
    return best_id, best_d


def pair_distance(a: str, b: str, kind: str = "sliding") -> float:
    """Distance between two non-empty words."""
    return float(block_distances(code_point_matrix([a]), code_point_matrix([b]), kind)[0, 0])
