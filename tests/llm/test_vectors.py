import numpy as np
import pytest

from cardledger.llm import neighbours, top_k, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, 0.0, 1) for i, v in rows], SCHEMA)


def brute(rows, every, k):
    found = {}
    for i, v in rows:
        if i % every == 0:
            scores = sorted((-float((v * w).sum()), j) for j, w in rows if j != i)
            found[i] = [(j, -s) for s, j in scores[:k]]
    return found


def by_query(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.fixture
def vectors():
    random_ = np.random.default_rng(5)
    rows = [(i, random_.normal(size=12).astype(np.float32).astype(float)) for i in range(300)]
    return rows + [(300 + i, rows[7][1]) for i in range(60)]


ODD = [(1000, None), (1050, []), (1100, [float("nan")] * 12), (1150, [float("inf")] * 12), (1200, [None] * 12)]


def test_exact_top_k_equals_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks, "CANDIDATE_ROWS", 64)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 5)
    found = by_query(top_k.exact_top_k(table(spark, vectors + ODD)))
    assert found == brute([(i, np.floor(256 * v)) for i, v in vectors], 50, 5)


def test_few_vectors_and_none(spark):
    rows = [(0, np.ones(3)), (1, np.ones(3)), (2, np.zeros(3))]
    assert by_query(top_k.exact_top_k(table(spark, rows))) == {0: [(1, 3 * 256 * 256), (2, 0)]}
    assert by_query(neighbours.approximate_neighbours(table(spark, rows))) == {0: [(1, 3.0)]}
    assert top_k.exact_top_k(table(spark, [])).count() == 0
    assert neighbours.approximate_neighbours(table(spark, [])).count() == 0


def test_neighbours_recall_and_scores(spark, vectors):
    found = by_query(neighbours.approximate_neighbours(table(spark, vectors + ODD)))
    true = brute(vectors, 20, 20)
    assert found.keys() == true.keys()
    assert all(len(own) == 20 for own in found.values())
    hits = [len({j for j, _ in found[i]} & {j for j, _ in true[i]}) / 20 for i in true]
    assert np.mean(hits) >= 0.9
    lengths = dict(vectors)
    for i, own in found.items():
        for j, score in own:
            assert score == pytest.approx(float(lengths[i] @ lengths[j]))


def test_substring_index_finds_all_codes_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 256, (500, 8), dtype=np.uint8)
    index = neighbours.SubstringIndex(codes, 24)
    for code in codes[:20]:
        apart = np.bitwise_count(codes ^ code).sum(axis=1)
        assert index.within(code, 1).tolist() == np.flatnonzero(apart <= 24).tolist()
