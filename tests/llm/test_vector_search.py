"""Vector search against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from subscope.llm.scratch import Scratch
from subscope.llm.vector_search import nearest

COLUMNS = "vec_id long, embedding array<float>, rank string"


def _search(spark, rows, **options):
    """Search for every twentieth vector; the table has a column named like a result's."""
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], COLUMNS)
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = {}
    for row in nearest(vectors, queries, Scratch(spark, "test"), **options).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


def _compare_all(rows, k=20):
    ids = np.array([i for i, _ in rows])
    held = np.array([v for _, v in rows], np.float32).astype(np.float64)
    best = {}
    for i, v in zip(ids, held):
        if i % 20 == 0:
            scores = (held * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            best[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return best


def test_finds_nine_of_ten_neighbours(spark):
    """Vectors of different norms without any structure are the hardest case."""
    draw = np.random.default_rng(1)
    drawn = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(drawn)]
    found, wanted = _search(spark, rows), _compare_all(rows)
    assert found.keys() == wanted.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 20 for q in wanted]
    assert np.mean(hits) >= 0.9
    for query, listed in found.items():
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0]))
        exact = {i: (np.float32(drawn[i]).astype(float) * np.float32(drawn[query]).astype(float)).sum() for i, _ in listed}
        assert all(abs(score - exact[i]) < 1e-12 for i, score in listed)


def test_copies_are_listed_by_id(spark):
    """A vector with thousands of copies: ties go to the smaller ids."""
    draw = np.random.default_rng(2)
    common = draw.normal(size=16).tolist()
    rows = [(i, common if i % 3 else draw.normal(size=16).tolist()) for i in range(4000)]
    found = _search(spark, rows, recall=1.0)
    wanted = [i for i in range(60) if i % 3]
    assert [i for i, _ in found[20]] == [i for i in wanted if i != 20][:20]
    assert [i for i, _ in found[3980]] == wanted[:20]


def test_odd_vectors_take_no_part(spark):
    rows = [(i, [1.0 + i, 2.0]) for i in range(5)]
    odd = [(20, None), (40, [0.0, 0.0]), (60, [float("nan"), 1.0]), (80, [None, 1.0]), (100, [float("inf"), 1.0]),
           (120, []), (140, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    found = _search(spark, rows + odd)
    assert {q: [i for i, _ in listed] for q, listed in found.items()} == {0: [4, 3, 2, 1]}


def test_empty_table_and_single_vector(spark):
    assert _search(spark, []) == {}
    assert _search(spark, [(0, [1.0, 0.0])]) == {}
    assert _search(spark, [(1, [1.0, 0.0])]) == {}
