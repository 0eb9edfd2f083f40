"""Links between documents that share most of their word shingles.

The documents are the rows of a sparse matrix and the shingles its columns; the
matrix times its transpose counts the shingles that two documents share. Spark
first cuts the matrix into blocks of documents that could be linked, and each
task multiplies one block.

The blocks come from keys: a document's shingles are sorted by hash, and each
three in a row make a key. If two documents have at least 85 % of all their
shingles in common, at least half of their keys are equal, however the others
lie between them. So a document of which hardly any key occurs elsewhere is
linked with nothing and never enters a block, even if it holds a passage that
millions of others hold too. Up to ``KEYS`` shingles all keys are used; longer
documents use about ``KEYS`` of them, chosen by hash, and the chance to miss a
link is below one in a billion, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.operators.components import connected_components
from hitlens.session import stored

SHINGLE_WORDS = 4
MIN_PERCENT = 85
KEYS = 64
MIN_SHARED_PERCENT = 15
"""Documents with a smaller share of keys found elsewhere have no link; linked ones have about half or more."""

BLOCK_DOCUMENTS = 20_000
"""Documents multiplied in one task; larger blocks are cut into tiles."""

MIX, MIX_AGAIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """The hash of each word, kept for the next time."""

    MOST = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def _joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` values in a row."""
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = out * MIX + hashes[i : i + count]
    out = (out ^ (out >> np.uint64(32))) * MIX_AGAIN
    return out ^ (out >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. Fewer words than a shingle are one shingle; a text without
    words, or null, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    return np.unique(_joined(hashes, min(SHINGLE_WORDS, len(words))))


def set_id(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys by which a document can meet those that share most of its shingles."""
    if len(shingles) < 3:  # linked with equal sets only
        return np.empty(0, np.int64)
    keys = _joined(shingles, 3)
    if len(shingles) > KEYS:
        keys = keys[keys < np.uint64(2**64 * KEYS // len(shingles))]
    return keys.view(np.int64)


def linked_rows(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> Iterator[tuple[int, int]]:
    """Links that join all sets of a block which have ``min_percent`` of their shingles in common, transitively.

    Rows of the product are worked out one at a time. Sets that a row reaches
    are not compared with each other, so a group of near-copies costs about one
    row, not one for each pair.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    _, columns, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    # Linked sets share one of their rarest columns: so many that the others alone would be too few.
    by_rarity = np.lexsort((columns, held_by[columns], rows))
    rank = np.arange(len(columns)) - starts[rows]
    rare = by_rarity[rank <= (sizes - -(-min_percent * sizes // 100))[rows]]
    rare = rare[held_by[columns[rare]] > 1]
    rare = rare[np.argsort(columns[rare], kind="stable")]
    rare_columns, rare_rows = columns[rare], rows[rare]
    marked, waiting = np.zeros(len(held_by), bool), np.ones(len(sets), bool)

    def reached_from(row: int) -> np.ndarray:
        own = columns[starts[row] : starts[row] + sizes[row]]
        first, last = np.searchsorted(rare_columns, own), np.searchsorted(rare_columns, own, "right")
        found = np.unique(np.concatenate([rare_rows[a:b] for a, b in zip(first, last, strict=True)]))
        found = found[waiting[found]]
        least, most = np.minimum(sizes[found], sizes[row]), np.maximum(sizes[found], sizes[row])
        found = found[100 * least >= min_percent * most]
        if not len(found):
            return found
        marked[own] = True
        ends = np.cumsum(sizes[found])
        at = np.arange(ends[-1]) + np.repeat(starts[found] - ends + sizes[found], sizes[found])
        shared = np.add.reduceat(marked[columns[at]], ends - sizes[found], dtype=np.int64)
        marked[own] = False
        return found[100 * shared >= min_percent * (sizes[row] + sizes[found] - shared)]

    # Sets of common shingles first: the centre of a group reaches most of it.
    for seed in np.argsort(-np.add.reduceat(held_by[columns], starts) / sizes, kind="stable").tolist():
        front = [seed] if waiting[seed] else []
        waiting[seed] = False
        while front:
            found = reached_from(front.pop())
            waiting[found] = False
            front += found.tolist()
            yield from ((seed, other) for other in found.tolist())


def _with_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, set_id, n_shingles, keys) of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"].to_pylist()]
            columns = [
                batch["doc_id"],
                pa.array([set_id(s) for s in sets], pa.binary()),
                pa.array(map(len, sets), pa.int64()),
                pa.array([block_keys(s) for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles", "keys"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {id_type}, set_id binary, n_shingles long, keys array<long>"
    )


def _blocks(sets: DataFrame) -> DataFrame:
    """(node, block): the sets that could be linked with others, and the block where they meet these."""
    keyed = sets.select("node", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    # Counted before the join, so that a key of very many documents is one row of each task.
    elsewhere = keyed.groupBy("key").count().where("count > 1").select("key")
    found = stored(keyed.join(elsewhere, "key"), "shared_keys")
    enough = found.groupBy("node").agg(F.count(F.lit(1)).alias("found"), F.first("n_keys").alias("n_keys"))
    enough = enough.where(100 * F.col("found") >= MIN_SHARED_PERCENT * F.col("n_keys")).select("node")
    left = stored(found.join(enough, "node").select("node", "key"), "block_keys")
    first = left.groupBy("key").agg(F.min("node").alias("first"))
    return connected_components(left.join(first, "key").select("node", "first")).toDF("node", "block")


def _links(sets: DataFrame) -> DataFrame:
    """(a, b): links that join all linked nodes. ``sets`` has block, node and shingles."""
    chunks = (
        sets.groupBy("block")
        .count()
        .where(F.col("count") > BLOCK_DOCUMENTS)
        .select("block", F.ceil(F.col("count") / BLOCK_DOCUMENTS).cast("int").alias("chunks"))
    )
    # In a large block every two chunks meet in a tile.
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: i != chunk)
    tiles = F.transform(others, lambda i: F.least(i, chunk) * F.col("chunks") + F.greatest(i, chunk))
    tile = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(tiles))

    def multiply(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_pylist()
        links = list(linked_rows([np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]))
        return pa.table({side: pa.array([nodes[x[i]] for x in links], pa.int64()) for i, side in enumerate("ab")})

    tiled = sets.join(chunks, "block", "left").select("block", "node", "shingles", tile.alias("tile"))
    return tiled.groupBy("block", "tile").applyInArrow(multiply, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least 85 % of the 4-word shingles
    that either has. ``component_id`` is the smallest doc_id that can be reached
    over links. Documents without words, null texts included, have no shingles
    and are linked with nothing. Repeated rows stay repeated. A null doc_id
    stays null and is never a component_id, unless no row of the group has an
    id. Other columns are not read.
    """
    rows = stored(_with_sets(docs), "shingle_sets")
    # Equal sets are one row of the matrix.
    distinct = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    sets = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_sets")
    blocks = _blocks(sets)
    members = stored(blocks.join(sets.select("node", "set_id", "first"), "node"), "block_members")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t) for t in batch["text"].to_pylist()]
            columns = [pa.array(map(set_id, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "shingles"])

    # Only texts of blocks are read into sets again; the set tells rows of one id apart.
    wanted = members.select(F.col("first").alias("wanted_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    found = texts.select("text").mapInArrow(to_sets, "set_id binary, shingles binary")
    filled = found.join(members, "set_id").select("block", "node", "shingles").dropDuplicates(["node"])
    groups = connected_components(_links(stored(filled, "block_sets"))).toDF("node", "group")
    least = groups.join(sets, "node").groupBy("group").agg(F.min("first").alias("least"))
    linked = groups.join(least, "group").select("node", "least")
    ids = sets.join(linked, "node", "left").select("set_id", F.coalesce("least", "first").alias("component"))
    empty = F.col("n_shingles") == 0
    return rows.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )
