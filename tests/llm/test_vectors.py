import numpy as np
import pytest
from pyspark.sql import functions as F

from chartpulse.llm import exact_search, queries, whitening

ODD = [(9000, None), (9050, [float("nan")] * 6), (9100, [None] * 6), (9150, [1.0]), (9200, []), (9250, [float("inf")] * 6)]


def table_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    x = random.normal(size=(700, 6)) @ random.normal(size=(6, 6)) * [1, 2, .5, 1, 3, 1]
    return np.concatenate([x, x[:20], np.zeros((2, 6))])


def test_scatter_is_exact_at_any_size():
    random = np.random.default_rng(3)
    for x in (random.integers(-500, 500, (301, 5)), random.integers(-2**62, 2**62, (9, 3)), np.full((4, 2), -7), np.array([[2**63 - 1, -2**63], [-2**63, 5]])):
        sums, products = whitening.scatter(x)
        whole = x.astype(object)
        assert sums == whole.sum(axis=0).tolist()
        assert all(products[i][j] == (whole[:, i] * whole[:, j]).sum() for i in range(x.shape[1]) for j in range(i, x.shape[1]))


def test_whitening_equals_brute_force(spark, vectors, tmp_path):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist())]
    table_of(spark, rows + ODD).withColumn("x", F.lit(0)).write.parquet(str(tmp_path / "embeddings.parquet"))
    out = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(out) == 4 * len(rows) and set(out.n) == {n}
    assert out.identity_error.max() < 1e-9
    for component, found in out[out.vec_id.notna()].groupby("component"):
        found = found.sort_values("vec_id")
        expected = (x - total / n) @ components[:, -component] / np.sqrt(values[-component])
        assert np.allclose(expected * np.sign(expected[0] * found.whitened.iloc[0]), found.whitened)
        assert np.allclose(found.explained, values[-component] / values.sum())
        assert found.deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    assert whitening.whiten_embeddings(table_of(spark, ODD[:1])).count() == 0
    assert whitening.whiten_embeddings(table_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whiten_embeddings(table_of(spark, [(1, [1.0, 2.0]), (2, [3.0, 2.0])])).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.whitened, r.explained) for r in line] == [(1, 1, -1.0, 1.0), (2, 1, 1.0, 1.0)]


def brute_force_search(rows, every, k):
    ids, x = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = []
    for i in np.flatnonzero(ids % every == 0):
        scores, others = x @ x[i], ids != ids[i]
        order = np.lexsort((ids[others], -scores[others]))[:k]
        out += [(int(ids[i]), rank + 1, int(ids[others][j]), int(scores[others][j])) for rank, j in enumerate(order)]
    return sorted(out)


def test_search_equals_brute_force(spark, vectors, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_BYTES", 300)
    rows = [(i * 5, v.tolist()) for i, v in enumerate(vectors)]
    table_of(spark, rows + ODD + rows[:3] + [(None, [1.0] * 6)]).withColumn("rank", F.lit(0)).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.exact_nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == brute_force_search(rows, 50, 5)


def test_search_of_few_rows_and_large_numbers(spark):
    few = exact_search.exact_nearest(table_of(spark, [(1, [1.0]), (2, [1e6]), (3, [-1e6])]), F.lit(True), scale=1)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in few.collect()) == [
        (1, 1, 2, 10**6), (1, 2, 3, -10**6), (2, 1, 1, 10**6), (2, 2, 3, -10**12), (3, 1, 1, -10**6), (3, 2, 2, -10**12)]
    big = exact_search.exact_nearest(table_of(spark, [(1, [2.0**30 + 1]), (2, [2.0**31 + 1]), (3, [2.0**31 + 3])]), F.col("vec_id") == 1, scale=1)
    assert [r.score for r in big.orderBy("rank").collect()] == [(2**30 + 1) * (2**31 + 3), (2**30 + 1) * (2**31 + 1)]
    assert exact_search.exact_nearest(table_of(spark, ODD), F.lit(True)).count() == 0


def test_limits_save_products():
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 8)) * 4000
    x = np.floor(centres[random.integers(0, 40, 8000)] + random.normal(size=(8000, 8)) * 50)
    pivots = exact_search.choose_pivots(x[:500], 16)
    query = x[:1] * 1.0
    queries_ = exact_search.Queries(np.array([0]), query, np.square(query).sum(axis=1), exact_search.pivot_distances(query, pivots))
    found = [(np.zeros(0, np.int64), np.zeros(0))]
    assert exact_search.search_block(queries_, np.arange(8000), x, pivots, 5, found) < 4000
    assert found[0][1][0] == (x[1:] @ x[0]).max()
