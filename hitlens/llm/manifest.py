"""A Merkle tree over a dataset's rows, and proofs that single rows belong to it.

Each group of rows has a tree of its own, and the roots of all groups form the
tree above them. Eight neighbours make a parent: the SHA-256 of their digests
in a row. A parent keeps a copy of its hash state before each child, so the
root that a changed row would give needs only the new digest and the siblings
to its right at each level, not the ones to its left.

Spark deals the rows in blocks of four levels, and one task hashes a block at a
time, so a group may hold any share of the rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hitlens.session import stored

FANOUT, LEVELS = 8, 4
DIGEST_CHARS = 64
PATH = "array<struct<place:int,children:string>>"
"""A node's way up: its place among the children of each parent, and their digests."""


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: ``-`` for each null, else the value's UTF-8 length, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


class Parent:
    """The hash of up to eight digests, with a copy of its state before each."""

    def __init__(self, children: str):
        self.children, self.before, state = children, [], hashlib.sha256()
        for at in range(0, len(children), DIGEST_CHARS):
            self.before.append(state.copy())
            state.update(children[at : at + DIGEST_CHARS].encode())
        self.digest = state.hexdigest()

    def siblings(self, place: int) -> str:
        return self.children[: place * DIGEST_CHARS] + self.children[(place + 1) * DIGEST_CHARS :]

    def with_child(self, place: int, digest: str) -> str:
        """This parent's digest if the child at ``place`` were ``digest``."""
        state = self.before[place].copy()
        state.update((digest + self.children[(place + 1) * DIGEST_CHARS :]).encode())
        return state.hexdigest()


def block_levels(digests: list[str], width: int, height: int) -> list[list[Parent]]:
    """The parents above a block of neighbours, level by level, in a tree whose lowest level has ``width`` nodes.

    A tree wider than a block goes on above it, so its blocks all have the full ``height``.
    """
    levels: list[list[Parent]] = []
    while len(levels) < height if width > FANOUT**height else len(digests) > 1:
        levels.append([Parent("".join(digests[i : i + FANOUT])) for i in range(0, len(digests), FANOUT)])
        digests = [p.digest for p in levels[-1]]
    return levels


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` (from 0, without gaps), and ``width``, the tree's rows.

    Rows are sorted by range, so no tree has to fit into one task.
    """
    keys = ["tree", *order]
    ranged = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()),
        "manifest_rows",
    )
    # An id's upper bits are the partition, in which a tree's rows follow each other.
    part = F.shiftright("id", 33).alias("part")
    pieces = ranged.groupBy("tree", part).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "tree",
        "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("width"),
    )
    placed = ranged.withColumn("part", F.shiftright("id", 33)).join(starts, ["tree", "part"])
    return placed.withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT**height)).groupBy("tree", "block")


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes (tree, at, width, digest) ``height`` levels up, one for each block."""
    size = FANOUT**height

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        digests, width, at = block["digest"].to_pylist(), block["width"][0].as_py(), block["at"][0].as_py()
        levels = block_levels(digests, width, height)
        top = levels[-1][0].digest if levels else digests[0]
        row = {"tree": block["tree"][0].as_py(), "at": at // size, "width": -(-width // size), "digest": top}
        return pa.Table.from_pylist([row])

    schema = "tree string, at long, width long, digest string"
    return _blocks(nodes.select("tree", "at", "width", "digest"), height).applyInArrow(climb, schema)


def _with_paths(nodes: DataFrame, widest: int, height: int) -> DataFrame:
    """(tree, at, top, path): each node's tree root and the runs on its way up to it."""
    if widest <= 1:
        return nodes.select("tree", "at", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))

    def runs(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = block_levels(block["digest"].to_pylist(), block["width"][0].as_py(), height)
        rows = []
        for i, at in enumerate(block["at"].to_pylist()):
            path = [
                {"place": i // FANOUT**k % FANOUT, "children": level[i // FANOUT ** (k + 1)].children}
                for k, level in enumerate(levels)
            ]
            rows.append({"tree": block["tree"][i].as_py(), "at": at, "block": at // FANOUT**height, "lower": path})
        item = pa.struct([("place", pa.int32()), ("children", pa.string())])
        types = [("tree", pa.string()), ("at", pa.int64()), ("block", pa.int64()), ("lower", pa.list_(item))]
        return pa.Table.from_pylist(rows, schema=pa.schema(types))

    lower = _blocks(nodes, height).applyInArrow(runs, f"tree string, at long, block long, lower {PATH}")
    upper = _with_paths(stored(_block_roots(nodes, height), "manifest_nodes"), -(-widest // FANOUT**height), height)
    return lower.join(upper.withColumnRenamed("at", "block"), ["tree", "block"]).select(
        "tree", "at", "top", F.concat("lower", "path").alias("path")
    )


def verify_rows(rows: DataFrame, height: int = LEVELS) -> DataFrame:
    """Check claimed digests against the tree of the true ones.

    ``rows`` has doc_id, group, digest (see ``row_digest``) and claimed, the
    digest to check. In each group, rows stand in order of doc_id, those of
    equal ids in that of digest; groups stand in order of their names, the null
    group first. Returns for every row:

    - doc_id, digest, subroot (the group's root) and root (of all groups);
    - proof_sha256, the SHA-256 of all siblings from the row up to the root;
    - folded_root, the root with ``claimed`` in place of the digest;
    - verified, whether that is the root.

    A lone row is its group's root, and a lone group's root is the root. Null
    ids come first. Repeated rows are separate leaves. Other columns are not read.
    One task hashes ``height`` levels at a time.
    """
    # Null and the empty name are different groups, and null sorts first.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    leaves = stored(_placed(rows.select(tree.alias("tree"), "doc_id", "digest", "claimed"), ["doc_id", "digest"]), "manifest_leaves")
    widest = leaves.agg(F.coalesce(F.max("width"), F.lit(0))).first()[0]
    tops = stored(_block_roots(leaves, height), "manifest_nodes")
    blocks = stored(_with_paths(tops, -(-widest // FANOUT**height), height), "manifest_paths")
    groups = blocks.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    groups = stored(_placed(groups, ["name"]), "manifest_groups")
    above = _with_paths(groups, groups.count(), height).withColumnRenamed("top", "root").withColumnRenamed("path", "above")
    above = groups.select("at", F.col("name").alias("tree")).join(above.drop("tree"), "at").drop("at")
    paths = blocks.join(above, "tree").select("tree", "at", "top", "root", F.concat("path", "above").alias("path"))

    def fold(block: pa.Table, path: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        digests = block["digest"].to_pylist()
        levels = block_levels(digests, block["width"][0].as_py(), height)
        subroot, root = path["top"][0].as_py(), path["root"][0].as_py()
        upper = [(Parent(run["children"]), run["place"]) for run in path["path"][0].as_py()]
        proofs, folded = [], []
        for i, claimed in enumerate(block["claimed"].to_pylist()):
            way = [(level[i // FANOUT ** (k + 1)], i // FANOUT**k % FANOUT) for k, level in enumerate(levels)] + upper
            proofs.append(hashlib.sha256("".join(p.siblings(place) for p, place in way).encode()).hexdigest())
            folded.append(reduce(lambda digest, step: step[0].with_child(step[1], digest), way, claimed))
        columns = {
            "doc_id": block["doc_id"],
            "digest": digests,
            "subroot": [subroot] * len(digests),
            "root": [root] * len(digests),
            "proof_sha256": proofs,
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
        return pa.table(columns)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, digest string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _blocks(leaves, height).cogroup(paths.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(fold, schema)
