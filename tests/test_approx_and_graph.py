"""Approximate, graph and model queries against brute-force answers and held-out checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hitlens.operators import graph
from hitlens.tables import read_hits


@pytest.fixture(scope="module")
def hits(spark, sf_dir):
    return read_hits(spark, sf_dir)


@pytest.fixture(scope="module")
def hits_pd(hits):
    return hits.toPandas()


def _dense_pagerank(edges: pd.DataFrame, d: float = 0.85) -> dict:
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in edges.itertuples():
        m[idx[r.dst], idx[r.src]] += r.w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    # r = (1-d)/n + d M r, solved directly.
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


def test_page_rank_matches_dense_solve(spark, hits, hits_pd):
    got = graph.page_rank_by_site(hits).toPandas()
    moves = hits_pd[hits_pd.path_duration.notna() & (hits_pd.path_duration != "null")]
    edges = moves.groupby(["app_id", "path_duration", "path"]).size().reset_index(name="w")
    edges = edges.rename(columns={"path_duration": "src", "path": "dst"})
    for app, e in list(edges.groupby("app_id"))[:6]:
        want = _dense_pagerank(e)
        mine = got[got.app_id == app].set_index("path")["rank"]
        assert set(mine.index) == set(want)
        assert abs(mine.sum() - 1) < 1e-9
        for p, v in want.items():
            assert abs(mine[p] - v) < 1e-9


def test_sites_cut_into_blocks_have_the_same_ranks(spark):
    rng = np.random.default_rng(3)
    pairs = rng.integers(0, 14, (60, 2))  # most moves lead to a page without a way out, so few rounds are needed
    moves = [("cut", f"/{a}", f"/{b}") for a, b in pairs] + [("cut", f"/{i % 14}", f"/end{i % 5}") for i in range(140)]
    moves += [("whole", "/a", "/b"), ("whole", "/b", "/c")]
    df = spark.createDataFrame(moves, "app_id string, path_duration string, path string")
    got = graph.page_rank_by_site(df, block_moves=35, tol=1e-6).toPandas()
    edges = pd.DataFrame(moves, columns=["app_id", "src", "dst"]).groupby(["app_id", "src", "dst"]).size().reset_index(name="w")
    for app, e in edges.groupby("app_id"):
        mine, want = got[got.app_id == app].set_index("path")["rank"].to_dict(), _dense_pagerank(e)
        assert set(mine) == set(want) and all(abs(mine[p] - want[p]) < 1e-4 for p in want)


def test_page_rank_converges_on_slow_graphs(spark):
    # A ring with one way out mixes slowly: rank circles for many rounds.
    moves = [("ring", f"/{i}", f"/{(i + 1) % 12}") for i in range(12)] + [("ring", "/0", "/out"), ("pair", "/a", "/b")]
    df = spark.createDataFrame(moves, "app_id string, path_duration string, path string")
    got = graph.page_rank_by_site(df).toPandas()
    edges = pd.DataFrame(moves, columns=["app_id", "src", "dst"]).assign(w=1)
    for app, e in edges.groupby("app_id"):
        mine = got[got.app_id == app].set_index("path")["rank"].to_dict()
        want = _dense_pagerank(e)
        assert set(mine) == set(want) and all(abs(mine[p] - want[p]) < 1e-9 for p in want)


def test_page_rank_without_moves_is_empty(spark):
    df = spark.createDataFrame([("a", None, "/x"), ("a", "null", "/y")], "app_id string, path_duration string, path string")
    assert graph.page_rank_by_site(df).count() == 0


def test_audience_components_match_union_find(hits, hits_pd):
    got = graph.site_audience_components(hits).toPandas().set_index("app_id")
    parent = {a: a for a in hits_pd.app_id.unique()}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for _, g in hits_pd.groupby("id"):
        sites = g.app_id.unique()
        for s in sites[1:]:
            ra, rb = find(sites[0]), find(s)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    members = pd.Series(comp).groupby(pd.Series(comp)).transform("size")
    least = pd.Series(comp).groupby(pd.Series(comp)).transform(lambda s: min(s.index))
    for a in parent:
        assert got.loc[a, "component"] == least[a]
        assert got.loc[a, "sites"] == members[a]
