"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked, and linked documents form a group, transitively. To find the links
without comparing all pairs, the 64 bits are cut into five blocks. At most four
bits differ, so one block is equal on both sides, and of the two halves that
the other four blocks form, one differs in two bits at most. Two 23-bit words
that differ in two bits at most always lie within four bits of a common word of
the binary Golay code. So each fingerprint gets the keys (equal block, nearby
code word): a few dozen, whatever the size of the table, and linked
fingerprints share one. Fingerprints that share a key are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.operators.components import connected_components
from hitlens.session import stored

MAX_BITS = 4
"""The largest distance that the key scheme covers."""

SHINGLE_SEED = 42
BUCKET_ROWS = 16_384
"""Fingerprints of one key compared in one task; larger buckets are cut into tiles."""

GOLAY_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11
BLOCK_WIDTHS = (13, 13, 13, 13, 12)


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words than a shingle is one shingle; one
    without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[-(last + 1) :].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SHINGLE_SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):  # bounds memory on very long texts
        votes += np.unpackbits(hashes[part : part + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp): every document's SimHash."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits by message, and the errors of up to four bits by syndrome with their number."""
    check = np.zeros(1 << (WORD_BITS - CHECK_BITS), np.int64)
    remainder = GOLAY_POLYNOMIAL ^ (1 << CHECK_BITS)
    by_bit = [1 << i for i in range(CHECK_BITS)]
    for bit in range(WORD_BITS - CHECK_BITS):
        by_bit.append(remainder)
        check[1 << bit : 2 << bit] = check[: 1 << bit] ^ remainder
        remainder <<= 1
        if remainder >> CHECK_BITS:
            remainder ^= GOLAY_POLYNOMIAL
    errors: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for n in range(5):
        for bits in combinations(range(WORD_BITS), n):
            syndrome = word = 0
            for b in bits:
                syndrome ^= by_bit[b]
                word |= 1 << b
            errors[syndrome].append(word)
    most = max(map(len, errors))
    table = np.array([e + [0] * (most - len(e)) for e in errors], np.int64)
    return check, table, np.array([len(e) for e in errors], np.int64)


def code_word_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` and the 12-bit indices of all code words within four bits of them."""
    check, errors, n_errors = _golay_tables()
    syndrome = (words & ((1 << CHECK_BITS) - 1)) ^ check[words >> CHECK_BITS]
    n = n_errors[syndrome]
    at = np.repeat(np.arange(len(words)), n)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
    return at, (words[at] ^ errors[syndrome[at], nth]) >> CHECK_BITS


def bucket_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fps`` and their bucket keys; any two within MAX_BITS share a key."""
    bits, blocks = fps.view(np.uint64), []
    for width in BLOCK_WIDTHS:
        blocks.append((bits & np.uint64((1 << width) - 1)).astype(np.int64))
        bits = bits >> np.uint64(width)
    at, keys = [], []
    for equal in range(len(blocks)):
        rest = [b for i, b in enumerate(blocks) if i != equal]
        for half in range(2):
            word = (rest[2 * half] | (rest[2 * half + 1] << BLOCK_WIDTHS[0])) & ((1 << WORD_BITS) - 1)
            where, index = code_word_keys(word)
            scheme = (2 * equal + half) << BLOCK_WIDTHS[0]
            at.append(where)
            keys.append(((scheme | blocks[equal][where]) << (WORD_BITS - CHECK_BITS)) | index)
    return np.concatenate(at), np.concatenate(keys)


def _flat(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of n positions reaches over the links (a, b)."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _reach(fps: np.ndarray, first: int, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links of a large bucket to one member of each of its groups, with no pair made twice."""
    left, right, todo = [], [], np.arange(len(fps))
    while len(todo):
        seed, todo, front = todo[0], todo[1:], [todo[0]]
        while front and len(todo):
            near = np.bitwise_count(fps[todo] ^ fps[front.pop()]) <= max_bits
            if near.any():
                found, todo = todo[near], todo[~near]
                front.extend(found)
                left.append(np.full(len(found), seed + first))
                right.append(found + first)
    return left, right


def _bucket_links(bucket: np.ndarray, fps: np.ndarray, max_bits: int) -> pd.DataFrame:
    """For rows sorted by bucket: each fingerprint's link to the first of its group in the bucket."""
    start = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    size = np.diff(np.append(start, len(bucket)))
    bits, left, right = fps.view(np.uint64), [], []
    for i in np.flatnonzero(size > 32):
        a, b = _reach(bits[start[i] : start[i] + size[i]], start[i], max_bits)
        left += a
        right += b
    after = np.repeat(start + size, size) - np.arange(len(bucket)) - 1  # rows of the same bucket that follow
    at, step = np.flatnonzero((after > 0) & (np.repeat(size, size) <= 32)), 1
    while len(at):
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
        step += 1
        at = at[after[at] >= step]
    if not left:
        return pd.DataFrame({"a": fps[:0], "b": fps[:0]})
    label = _flat(np.concatenate(left), np.concatenate(right), len(fps))
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return pd.DataFrame({"a": fps[linked], "b": fps[label[linked]]}).drop_duplicates()


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b): links that join all fingerprints within ``max_bits`` of each other, transitively.

    ``fps`` has one column ``fp`` of distinct values. Each bucket gives fewer
    links than it has rows, never all of its pairs. A bucket of more than
    ``bucket_rows`` rows is cut into chunks, and each pair of chunks is a task.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def to_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf["fp"].to_numpy(np.int64)
            at, keys = bucket_keys(values)
            yield pd.DataFrame({"bucket": keys, "fp": values[at]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for pdf in batches:
            bucket = np.concatenate((bucket, pdf["bucket"].to_numpy(np.int64)))
            values = np.concatenate((values, pdf["fp"].to_numpy(np.int64)))
            whole = np.searchsorted(bucket, bucket[-1]) if len(bucket) else 0
            if whole:  # the last bucket may go on in the next batch
                yield _bucket_links(bucket[:whole], values[:whole], max_bits)
                bucket, values = bucket[whole:], values[whole:]
        if len(bucket):
            yield _bucket_links(bucket, values, max_bits)

    keyed = fps.select("fp").mapInPandas(to_keys, "bucket long, fp long")
    chunks = (
        keyed.groupBy("bucket")
        .count()
        .where(F.col("count") > bucket_rows)
        .select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: i != chunk)
    tiles = F.transform(others, lambda i: F.least(i, chunk) * F.col("chunks") + F.greatest(i, chunk))
    tile = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(tiles))
    return (
        keyed.join(chunks, "bucket", "left")
        .select("bucket", "fp", tile.alias("tile"))
        .select((F.col("bucket") + F.shiftleft(F.col("tile").cast("long"), 32)).alias("bucket"), "fp")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is the SimHash as 16 hexadecimal digits; ``component_id`` is
    the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits. Null and empty texts have fingerprint zero and are linked
    like any other. Repeated rows stay repeated. A null doc_id stays null and is
    never a component_id, unless no row of the group has an id. Other columns
    are not read.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(first.select("fp"), max_bits)).toDF("fp", "group")
    least = groups.join(first, "fp").groupBy("group").agg(F.min("first").alias("least"))
    linked = groups.join(least, "group").select("fp", "least")
    ids = first.join(linked, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    return rows.join(ids, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
