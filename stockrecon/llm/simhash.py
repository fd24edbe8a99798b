"""SimHash near-duplicates with a hierarchical index in Gray order.

Two fingerprints that differ in at most d bits agree in at least one of d + 1
blocks of bits. So every distinct fingerprint is dealt once for each block to the
partition of that block's value, which is the root pattern of a tree. In the
partition the fingerprints are sorted by Gray rank, where neighbours share long
masked patterns; the shared bytes form the upper nodes. Pairs of nodes are compared
from the top down, the differences add up, and a pair of groups is dropped whole as
soon as they exceed d. What comes out is a spanning forest of each partition's links,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import packed, stored
from .components import connected_components

#: Node pairs compared at once; deeper pairs wait, so memory does not follow the group's size.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the hashes of all word shingles; zero for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = ends - [len(t) + 1 for t in tokens]
    last = max(len(tokens) - shingle + 1, 1)
    stops = (ends[min(shingle, len(tokens)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:last].tolist(), stops, strict=True)), ">u8", last)
    ones = np.zeros(64, np.int64)
    for first in range(0, last, 1 << 16):
        part = hashes[first:first + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) per row: the fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the binary-reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(values: np.ndarray, front: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct values in Gray order that share `front` bits and differ in at most `distance`.

    The nodes of a level are the groups that share their first bits: `front` at the
    top, eight more on each level. Gray order keeps every group in one run, so a node
    is the number of a run.
    """
    depths = [*range(front, 64, 8), 64]
    firsts = []
    for bits in depths:
        prefix = values >> np.uint64(64 - bits)
        firsts.append(np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1]))))
    top = np.arange(len(firsts[0]))
    waiting = [(0, top, top, np.zeros(len(top), np.int64))]
    children = [np.searchsorted(firsts[d + 1], np.append(firsts[d], len(values))) for d in range(len(depths) - 1)]
    while waiting:
        level, a, b, spent = waiting.pop()
        if level == len(depths) - 1:
            apart = a < b
            yield a[apart], b[apart]
            continue
        begin = children[level]
        high = begin[b + 1] - begin[b]
        amount = (begin[a + 1] - begin[a]) * high
        if amount.sum() > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half], spent[:half]), (level, a[half:], b[half:], spent[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), amount)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(amount) - amount, amount)
        left, right = begin[a[pair]] + place // high[pair], begin[b[pair]] + place % high[pair]
        below = firsts[level + 1]
        total = spent[pair] + np.bitwise_count(
            ((values[below[left]] ^ values[below[right]]) << np.uint64(depths[level])) >> np.uint64(
                64 - depths[level + 1] + depths[level]))
        keep = (total <= distance) & (left <= right)
        if keep.any():
            waiting.append((level + 1, left[keep], right[keep], total[keep]))


def forest(values: np.ndarray, front: int, distance: int) -> np.ndarray:
    """For each value the index of a linked one, such that following them joins all that are linked."""
    root = np.arange(len(values))
    for a, b in close_pairs(values, front, distance):
        while len(a):
            for _ in range(64):
                up = root[root]
                if (up == root).all():
                    break
                root = up
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
    return root


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct `bits` within the distance."""
    blocks = distance + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]

    def turned(k: int) -> Column:
        """The fingerprint with block k in front."""
        shift = edges[k]
        return F.col("bits") if not shift else F.shiftleft("bits", shift).bitwiseOR(
            F.shiftrightunsigned("bits", 64 - shift))

    dealt = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), turned(k).alias("turned"),
                 F.shiftrightunsigned(turned(k), 64 - edges[k + 1] + edges[k]).alias("pattern"))
        for k in range(blocks)])).alias("x")).select("x.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("block").to_numpy(), b.column("turned").to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        block = np.concatenate([part[0] for part in parts])
        bits = np.concatenate([part[1] for part in parts]).view(np.uint64)
        for k in range(blocks):
            own = bits[block == k]
            if len(own) < 2:
                continue
            own = own[np.argsort(gray_rank(own))]
            root = forest(own, edges[k + 1] - edges[k], distance)
            linked = np.flatnonzero(root != np.arange(len(own)))
            back = np.uint64(edges[k])
            turn = (lambda v: v >> back | v << (np.uint64(64) - back)) if edges[k] else (lambda v: v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(turn(own[linked]).view(np.int64)), pa.array(turn(own[root[linked]]).view(np.int64))],
                names=["a", "b"])

    return dealt.repartition("block", "pattern").select("block", "turned").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per input row.

    Texts whose fingerprints differ in at most `distance` bits are linked, and
    component_id is the smallest doc_id reachable over links. Null and empty texts have
    fingerprint zero and are linked like any other; so are repeated rows. Rows without a
    doc_id take part, but never name a component that has an id. Extra columns are
    ignored. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle))
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = connected_components(fingerprint_links(distinct, distance))
    classes = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    names = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    members = classes.join(names, "root").select("bits", "component_id")
    return marked.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    It is the one with the smallest doc_id, and among equal ids the one whose text has the
    smallest hash. Documents without an id come last. Different texts stay even if they
    share an id or have none.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    found = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle, distance)
    first = found.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("name")).distinct()
    rows = docs.select(packed(docs).alias("row"), name.alias("name"))
    return rows.join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")
