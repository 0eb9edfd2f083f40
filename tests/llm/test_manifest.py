from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hitlens.llm.manifest import row_digest, verify_rows

ROWS = "doc_id long, group string, digest string, claimed string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each node in order."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in {r[1] for r in rows}}
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    out = []
    for g, more in zip(names, above, strict=True):
        subroot, siblings = trees[g]
        for r, own in zip(groups[g], siblings, strict=True):
            out.append((r[0], r[2], subroot, root, sha(*own, *more), r[2] == r[3]))
    return out


@pytest.mark.parametrize("height", [1, 4])
def test_roots_and_proofs_match_a_plain_tree(spark, height):
    sizes = {None: 1, "": 9, "a": 64, "b": 65, "é": 200, "z": 2, **{f"lang{i}": 1 for i in range(5)}}
    rows = []
    for g, n in sizes.items():
        for i in range(n):
            digest = sha(str(g), str(i))
            rows.append((None if i == 3 else i // 2, g, digest, sha("other") if i % 3 == 1 else digest))
    rows.append(rows[20])
    out = verify_rows(spark.createDataFrame(rows, ROWS).selectExpr("*", "1 as at", "'x' as tree"), height).collect()
    assert sorted(map(repr, ((r.doc_id, r.digest, r.subroot, r.root, r.proof_sha256, r.verified) for r in out))) == sorted(
        map(repr, expected(rows))
    )


def test_folded_root_is_the_root_of_the_changed_dataset(spark):
    rows = [(i, "ab"[i % 2], sha(str(i)), sha(str(i))) for i in range(40)]
    changed = [(i, g, d, sha("new") if i == 17 else c) for i, g, d, c in rows]
    folded = verify_rows(spark.createDataFrame(changed, ROWS)).where("doc_id = 17").first().folded_root
    rebuilt = [(i, g, c, c) for i, g, _, c in changed]
    assert folded == verify_rows(spark.createDataFrame(rebuilt, ROWS)).first().root


def test_lone_rows_and_empty_tables(spark):
    lone = verify_rows(spark.createDataFrame([(1, None, sha("x"), sha("x"))], ROWS)).first()
    assert lone.root == lone.subroot == lone.folded_root == sha("x") and lone.verified and lone.proof_sha256 == sha("")
    assert verify_rows(spark.createDataFrame([], ROWS)).count() == 0


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(12, None, "é-"), (12, "-", "")], "n long, a string, b string")
    got = [r[0] for r in rows.select(row_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert got == [sha("2:12-3:é-"), sha("2:121:-0:")]
