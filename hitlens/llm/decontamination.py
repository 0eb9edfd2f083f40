"""Finding benchmark items inside training documents.

A window as long as a benchmark item slides over each document, word by word; a
document shorter than the item is one window as a whole.
Windows get SimHash fingerprints; an index over blocks of the fingerprints'
bits finds all items of that length within a radius, and the exact similarity
of the weighted word shingles decides. Windows that share too few shingles with
any item to reach the similarity are passed over first, which loses nothing.
Items that mostly repeat the same words are compared with all other windows,
since few changes can alter their fingerprints in many bits.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 24
"""Differing bits up to which windows are compared exactly.

At a similarity of 0.8 the fingerprints differ in about 10 of 64 bits, with a
standard deviation under 3.
"""

BENCHMARK_BYTES = 32_000_000
"""Items that one pass over the documents compares; larger benchmarks take several."""

MATCH_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long"
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, without case and ASCII punctuation; equal only within one process."""
    words = (text or "").lower().encode().translate(_SPACES).split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def window_fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each run of ``size`` shingles, from running sums of their bits."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint weight of two texts' shingles; a shingle weighs as often as it occurs."""
    values, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = (np.bincount(x, minlength=len(values)) for x in (at[: len(a)], at[len(a) :]))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class FingerprintIndex:
    """Items by blocks of their fingerprints' bits.

    The bits are cut into one block more than the radius. Fingerprints within
    the radius agree in one block at least, so the items that share a block with
    a window include all within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int = RADIUS):
        self.fingerprints, self.radius = fingerprints.tolist(), radius
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks: list[tuple[int, int, dict[int, list[int]]]] = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            table, mask = defaultdict(list), (1 << (b - a)) - 1
            for item, value in enumerate(self.fingerprints):
                table[value >> a & mask].append(item)
            self.blocks.append((a, mask, dict(table)))

    def near(self, fingerprint: int) -> list[int]:
        found = set()
        for shift, mask, table in self.blocks:
            found.update(table.get(fingerprint >> shift & mask, ()))
        return sorted(i for i in found if (self.fingerprints[i] ^ fingerprint).bit_count() <= self.radius)


class Benchmark:
    """A benchmark's items, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float):
        self.similarity = similarity
        by_length = defaultdict(list)
        for item_id, text in items:
            words = word_hashes(text)
            if len(words):
                by_length[len(words)].append((item_id, shingle_hashes(words, min(SHINGLE_WORDS, len(words)))))
        self.lengths, shingles = {}, defaultdict(list)
        for n, entries in sorted(by_length.items()):
            size = len(entries[0][1])
            prints = np.concatenate([window_fingerprints(s, size) for _, s in entries])
            # Shingles of near equal weight can turn any bit of a repetitive text's fingerprint.
            repetitive = [i for i, (_, s) in enumerate(entries) if 2 * len(np.unique(s)) < len(s)]
            self.lengths[n] = (entries, FingerprintIndex(prints), repetitive)
            shingles[min(SHINGLE_WORDS, n)] += [s for _, s in entries]
        self.shingles = {k: np.unique(np.concatenate(s)) for k, s in shingles.items()}
        self.filters = {}
        for k, known in self.shingles.items():
            self.filters[k] = np.zeros(1 << 20, bool)
            self.filters[k][known >> np.uint64(44)] = True

    def matches(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """The best window of each item found: its similarity, first word and length."""
        words, best = word_hashes(text), {}
        known = {}
        for k, table in self.filters.items():
            shingles = shingle_hashes(words, k)
            maybe = np.flatnonzero(table[shingles >> np.uint64(44)])
            table = self.shingles[k]
            hits = maybe[table[np.searchsorted(table, shingles[maybe]) % len(table)] == shingles[maybe]]
            if len(hits):
                known[k] = shingles, hits
        for n, (entries, index, repetitive) in self.lengths.items() if known else ():
            if min(SHINGLE_WORDS, n) not in known:
                continue
            shingles, hits = known[min(SHINGLE_WORDS, n)]
            of_item = len(entries[0][1])
            size = min(of_item, len(shingles))
            # Two sets with similarity s share s / (1 + s) of the sum of their sizes, and no more than the smaller has.
            least = int(np.ceil(self.similarity / (1 + self.similarity) * (size + of_item) - 1e-9))
            if least > size:
                continue
            starts = self._rich_windows(hits, size, least, len(shingles))
            if not len(starts):
                continue
            prints = window_fingerprints(shingles[starts[0] : starts[-1] + size], size)[starts - starts[0]]
            for at, fingerprint in zip(starts.tolist(), prints.tolist(), strict=True):
                for i in {*index.near(fingerprint), *repetitive}:
                    item_id, item = entries[i]
                    alike = weighted_similarity(shingles[at : at + size], item)
                    if alike >= self.similarity and alike > best.get(item_id, (0,))[0]:
                        best[item_id] = alike, at, min(n, len(words))
        return best

    @staticmethod
    def _rich_windows(hits: np.ndarray, size: int, least: int, total: int) -> np.ndarray:
        """Starts of the windows of ``size`` shingles that have ``least`` known ones or more."""
        if len(hits) < least:
            return hits[:0]
        change = np.zeros(total + 2, np.int64)
        np.add.at(change, np.maximum(hits - size + 1, 0), 1)
        np.add.at(change, hits + 1, -1)
        return np.flatnonzero(np.cumsum(change)[: total - size + 1] >= least)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): items of ``benchmark`` found in ``docs``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is
    found if a window of as many words, or the whole of a shorter document, has a
    weighted 5-word-shingle similarity of ``similarity`` or more; one row tells
    its best window. Items of fewer
    than five words must occur word for word; items without words, and null
    texts, match nothing. Repeated rows give repeated matches, repeated items
    one. The benchmark is the query set: it is compared in parts of 32 MB, each
    with all documents.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, found = size // BENCHMARK_BYTES + 1, None
    for part in range(parts):
        in_part = F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part
        items = [tuple(r) for r in benchmark.where(in_part).select("item_id", "text").distinct().collect()]

        def search(batches: Iterator[pd.DataFrame], items: list = items) -> Iterator[pd.DataFrame]:
            wanted = Benchmark(items, similarity)
            for pdf in batches:
                rows = [
                    (doc_id, item_id, *match)
                    for doc_id, text in zip(pdf["doc_id"].tolist(), pdf["text"].tolist(), strict=True)
                    for item_id, match in wanted.matches(text).items()
                ]
                names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

        matches = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, MATCH_SCHEMA)
        found = matches if found is None else found.union(matches)
    return found
