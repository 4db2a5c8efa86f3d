"""Hard-negative mining against a full comparison of all vectors."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from quarry.llm import hard_negatives
from quarry.llm.hard_negatives import hilbert_index, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, is_anchor boolean, ids string"


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_cell_through_neighbours(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def by_comparison(rows, positives, negatives):
    rows = [(i, label, vector) for i, label, vector, *_ in rows if label is not None and vector is not None and None not in vector]
    found = set()
    for anchor, label, vector in rows:
        if anchor % 3:
            continue
        scored = sorted((-int(np.dot(vector, other)), i, other_label) for i, other_label, other in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(window[:negatives], 1)}
    return found


@pytest.mark.parametrize("scale", [1, 40_000])
def test_matches_comparison_of_all_vectors(spark, monkeypatch, scale):
    """Clusters, a vector that a third of the rows share, ties, a rare label and nulls."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "SEARCHED_ANCHORS", 60)
    monkeypatch.setattr(hard_negatives, "SCORES", 200)
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 9))
    vectors = (centres[rng.integers(0, 6, 400)] + rng.integers(-6, 7, (400, 9))) * scale
    vectors[::3] = vectors[0]
    rows = [(i, int(rng.integers(0, 4)), vector, i % 3 == 0, "x") for i, vector in enumerate(vectors.tolist())]
    rows += [(400, 9, vectors[1].tolist(), False, None), (402, 9, vectors[1].tolist(), True, None), (405, 8, vectors[1].tolist(), True, None),
             (408, None, vectors[2].tolist(), True, None), (411, 1, None, True, None), (414, 1, [None] * 9, True, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), positives=4, negatives=3).collect()
    expected = by_comparison(rows, 4, 3)
    assert len(found) == len(expected) > 100
    assert {tuple(row) for row in found} == expected


def test_far_blocks_stay_unread():
    """A block whose range allows no score within a window has no reader."""
    import pandas as pd

    anchors = pd.DataFrame({"vec_id": [0], "label": [1], "vector": [np.array([10, -10])]})
    search = hard_negatives.Search(anchors, np.array([[80.0]]), np.array([[100.0]]), False, 5)
    near, far = (np.array([3, -6]), np.array([5, -4])), (np.array([0, 0]), np.array([3, 2]))
    assert list(search.reads(2, *near)) == [0]
    assert not len(search.reads(2, *far)) and not len(search.reads(1, *near))


def test_empty_and_short_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(0, 1, [2], True, ""), (1, 1, [2, 5], False, ""), (2, 2, [2], False, ""), (3, 2, [], False, "")]
    assert [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()] == [(0, 1, 1, 2, 4, 4)]
