"""Removal of long repeated byte strings with sharded suffix arrays.

A byte is removed if it lies in a string of `length` bytes that also starts in a
document with a smaller id. Equal strings must meet in one suffix array, so texts are
cut at anchors: the k-gram with the smallest hash in every string of that length.
Equal strings have equal anchors.

1. An anchor and the strings that start around it make a stretch of text. Hashes of
   anchors and whole stretches are compared first. Anchors that occur once cannot belong
   to a repeated string, and of equal stretches all but the first document's are removed
   whole, so copies and shared passages need no sorting.
2. The different stretches around a shared anchor are dealt to shards by anchor. Each
   shard sorts its suffixes by induced sorting, computes the permuted common prefixes,
   and finds for every string the smallest document that holds it.
3. The repeated strings of a document are merged, cut out, and counted.

An anchor that very many different stretches share, such as a common phrase, is split:
the strings around it are dealt one by one, by a hash of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mixed, pieces, text_bytes
from .common import stored

#: Bytes of an anchor. Shorter ones meet by chance more often, longer ones lie closer together.
ANCHOR = 20
#: Text bytes that one shard answers for, and bytes that it sorts at once.
SHARD_BYTES = 32 << 20
SORT_BYTES = 3 << 20
#: Stretches, and bytes of them, that a task holds before it deals them to the shards.
HELD_STRETCHES = 3_000_000
HELD_BYTES = 64 << 20
#: Different stretches around one anchor beyond which its strings are dealt one by one.
CROWDED = 2_000

# ---------------------------------------------------------------- suffix arrays


def _suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The text ends in its only zero."""
    turns = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[turns] < text[turns + 1], True)
    return np.repeat(rises, np.diff(np.concatenate(([-1], turns, [len(text) - 1]))))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones in the order given.

    The buckets of the letters are filled one after another, each in waves: placing
    suffixes places their predecessors, which may land in the same bucket.
    """
    size = np.bincount(text)
    ends = np.cumsum(size)
    starts = (ends - size).tolist()
    ends = ends.tolist()
    heads, tails = list(starts), list(ends)
    out = np.full(len(text), len(text) - 1, np.int64)

    def place_before(found: np.ndarray, rising: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] == rising]
        letters = text[before]
        before = before[np.argsort(letters, kind="stable")]
        amounts = np.bincount(letters)
        first = 0
        for letter in np.flatnonzero(amounts).tolist():
            amount = int(amounts[letter])
            part = before[first:first + amount]
            first += amount
            if rising:
                tails[letter] -= amount
                out[tails[letter]:tails[letter] + amount] = part[::-1]
            else:
                out[heads[letter]:heads[letter] + amount] = part
                heads[letter] += amount

    letters = text[seeds]
    seeds = seeds[np.argsort(letters, kind="stable")]
    seed_ends = np.cumsum(np.bincount(letters, minlength=len(size)))
    used = np.flatnonzero(size).tolist()
    for letter in used:
        done = starts[letter]
        while done < heads[letter]:
            done, first = heads[letter], done
            place_before(out[first:done].copy(), rising=False)
        place_before(seeds[(seed_ends[letter - 1] if letter else 0):seed_ends[letter]], rising=False)
    for letter in reversed(used):
        done = ends[letter]
        while done > tails[letter]:
            done, end = tails[letter], done
            place_before(out[done:end][::-1].copy(), rising=True)
        place_before(out[starts[letter]:heads[letter]][::-1].copy(), rising=True)
    return out


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first `depth` names.

    Neighbouring names are joined into new names, which halves the problem each time.
    """
    rank, joined = names, 1
    while joined < depth and rank.max() < len(rank) - 1:
        follow = np.zeros_like(rank)
        follow[:-joined] = rank[joined:] + 1
        key = rank * (len(rank) + 1) + follow
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        joined *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffixes of a byte string in order, by induced sorting; equal beyond `depth` bytes they may stand in any order."""
    text = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    smaller = _suffix_types(text)
    leftmost = np.flatnonzero(smaller & ~np.concatenate(([True], smaller[:-1])))
    if len(text) == 1:
        return np.zeros(0, np.int64)
    order = _induce(text, smaller, leftmost)
    # Equal substrings between one leftmost-smaller suffix and the next get equal names.
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
    placed = order[length[order] > 0]
    a, b = placed[:-1], placed[1:]
    same = length[a] == length[b]
    pending, step = np.flatnonzero(same), 0
    while len(pending):
        equal = text[a[pending] + step] == text[b[pending] + step]
        same[pending[~equal]] = False
        step += 1
        pending = pending[equal]
        pending = pending[step < length[a[pending]]]
    names = np.zeros(len(text), np.int64)
    names[placed] = np.concatenate(([0], np.cumsum(~same)))
    ranked = leftmost[_order_names(names[leftmost], depth or len(leftmost))]
    return _induce(text, smaller, ranked)[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position in text order, the prefix its suffix shares with the one before it, up to `most`."""
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    # Eight bytes at a time; behind the end stand zeros, which the distance to the end cuts off.
    padded = np.append(text, np.zeros(most + 8, np.uint8)).astype(np.uint64)
    eight = sum(padded[k:len(padded) - 7 + k] << np.uint64(8 * k) for k in range(8))
    shared = np.zeros(len(text), np.int64)
    live = np.flatnonzero(before >= 0)
    for step in range(0, most, 8):
        differs = eight[live + step] ^ eight[before[live] + step]
        lowest = differs & (~differs + np.uint64(1))
        shared[live] += np.where(differs == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        live = live[differs == 0]
    return np.minimum(np.minimum(shared, most), len(text) - np.maximum(np.arange(len(text)), before))


def repeated_starts(segments: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, offset) of every string of `length` bytes that a segment of a smaller owner holds too."""
    sizes = np.array([len(s) + 1 for s in segments])
    firsts = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8)  # no UTF-8 text holds 0xff
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length)
    of = np.repeat(np.arange(len(segments)), sizes)
    whole = np.arange(len(text)) + length < (firsts + sizes)[of]
    # Runs of suffixes with a common prefix of the full length hold the same string.
    run = np.cumsum(shared[order] < length) - 1
    keep = whole[order]
    order, run = order[keep], run[keep]
    least = np.full(int(run.max()) + 1 if len(run) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, run, owners[of[order]])
    found = order[owners[of[order]] > least[run]]
    return of[found], found - firsts[of[found]]


def settle_copies(segments: list[bytes], docs: list[int]) -> tuple[list[int], list[int]]:
    """Split equal segments into those of the smallest document and the others, which it repeats whole."""
    least: dict[bytes, int] = {}
    for segment, doc in zip(segments, docs, strict=True):
        least[segment] = min(doc, least.get(segment, doc))
    first = [least[segment] == doc for segment, doc in zip(segments, docs, strict=True)]
    return [k for k, yes in enumerate(first) if yes], [k for k, yes in enumerate(first) if not yes]


def _zipped(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unzipped(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


# ---------------------------------------------------------------- anchors


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, end start, hash) runs: strings starting in a run share the anchor's hash."""
    starts = len(data) - length + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    value, width = data.astype(np.uint64) + np.uint64(1), 1
    done, have = np.zeros(len(data), np.uint64), 0
    factor = 0x9E3779B97F4A7C15
    bits = ANCHOR
    while bits:  # the hash of ANCHOR bytes from hashes of 1, 2, 4 ... bytes
        if bits & 1:
            done = done[:len(value) - have] if have else done[:len(value)]
            done = done * np.uint64(pow(factor, width, 1 << 64)) + value[have:have + len(done)]
            have += width
        bits >>= 1
        if bits:
            value = value[:-width] * np.uint64(pow(factor, width, 1 << 64)) + value[width:]
            width *= 2
    hashes = mixed(done)
    window = length - ANCHOR + 1
    least, span = hashes, 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (window - span)], least[window - span:]) if window > span else least
    least = least[:starts]
    text = np.searchsorted(offsets, np.arange(starts), "right") - 1 if len(offsets) > 2 else np.zeros(starts, np.int64)
    whole = np.arange(starts) + length <= offsets[text + 1]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])))
    first = np.flatnonzero(new)
    end = np.append(first[1:], starts)
    keep = whole[first]
    return first[keep], end[keep], least[first[keep]]


def stretch_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every stretch [first, end) from sums over the whole text."""
    base = 0xD6E8FEB86659FD93
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(data), factor, np.uint64)))
                       for factor in (base, pow(base, -1, 1 << 64)))
    letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters[data] * powers[:-1])))
    return mixed((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))


def _slices(keys: np.ndarray, amount: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by key and the boundaries of `amount` keys in it."""
    order = np.argsort(keys, kind="stable")
    return order, np.searchsorted(keys[order], np.arange(amount + 1))


def _squeezed(values: np.ndarray) -> bytes:
    """Ascending-ish whole numbers as compressed differences, one byte plane after another."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(data: bytes) -> np.ndarray:
    amount = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * amount, codec="zstd"), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, amount).T).view(np.int64).ravel())


# What is known about the strings that start in a run: that they repeat, or that they have to be sorted, by
# anchor or, around a crowded anchor, one by one.
REPEATED, BY_ANCHOR, BY_STRING = 0, 1, 2

_RUNS = "bucket long, kind int, docs binary, firsts binary, ends binary"
_NAMES = ["bucket", "kind", "docs", "firsts", "ends"]


def _bundled(kind: int, docs: np.ndarray, first: np.ndarray, end: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Runs [first, end) of documents in one row per bucket of documents."""
    order, edges = _slices(docs % buckets, buckets)
    used = np.flatnonzero(np.diff(edges))
    columns = [[_squeezed(values[order[edges[k]:edges[k + 1]]]) for k in used] for values in (docs, first, end)]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array([kind] * len(used), pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], names=_NAMES)


def _by_document(bundles: DataFrame) -> DataFrame:
    """(doc, kind, runs) from bundles: one row per document and kind."""
    def gather(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for kind, *packed in zip(*(batch.column(name).to_pylist() for name in _NAMES[1:]), strict=True):
                found.setdefault(kind, []).append(tuple(map(_restored, packed)))
        for kind, parts in found.items():
            rows = _per_document(*(np.concatenate(column) for column in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array([kind] * len(rows), pa.int32()), rows.column("runs")], names=["doc", "kind", "runs"])

    return bundles.groupBy("bucket").applyInArrow(gather, "doc long, kind int, runs binary")


def _per_document(docs: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows (doc, packed pairs first and end), one per document. Pairs that touch become one."""
    order = np.lexsort((first, docs))
    docs, first, end = docs[order], first[order].astype(np.int32), end[order].astype(np.int32)
    new = np.concatenate(([True], (docs[1:] != docs[:-1]) | (first[1:] != end[:-1])))[:len(docs)]
    start = np.flatnonzero(new)
    docs, pairs = docs[start], np.column_stack([first[start], end[np.append(start[1:], len(end)) - 1]])
    edge = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1])))[:len(docs)]
    parts = [pairs[a:b].tobytes() for a, b in zip(edge, np.append(edge[1:], len(docs)), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(docs[edge], pa.int64()), pa.array(parts, pa.binary())], names=["doc", "runs"])


def _pairs(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2).astype(np.int64)


def _covered(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal covered stretches [first, end) of strings that start in the runs."""
    runs = runs[np.argsort(runs[:, 0])]
    reach = np.maximum.accumulate(runs[:, 1] - 1 + length)
    new = np.concatenate(([True], runs[1:, 0] > reach[:-1]))
    return runs[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(runs)) - 1]


def _compared(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """Bundles of runs around shared anchors, each known to repeat or to be sorted."""
    names = ["shard", "anchors", "stretches", "docs", "firsts", "sizes"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deal(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            hashes, stretches, docs, first, size = (np.concatenate(column) for column in zip(*held, strict=True))
            order, edges = _slices(((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64), shards)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            used = np.flatnonzero(np.diff(edges))
            cut = [order[edges[k]:edges[k + 1]] for k in used]
            return pa.RecordBatch.from_arrays([
                pa.array(used, pa.int64()), *[pa.array([values[c].tobytes() for c in cut], pa.binary()) for values in (short, stretches)],
                *[pa.array([_squeezed(values[c]) for c in cut], pa.binary()) for values in (docs, first, size)]], names=names)

        held, amount = [], 0
        for rows, data, offsets in pieces(batches):
            first, end, hashes = anchors(data, offsets, length)
            text = np.searchsorted(offsets, first, "right") - 1
            held.append((hashes, stretch_hashes(data, first, end + length - 1), rows.column("doc").to_numpy()[text],
                         (first - offsets[text]).astype(np.int32), (end - first).astype(np.int32)))
            amount += len(first)
            if amount >= HELD_STRETCHES:
                yield deal(held)
                held, amount = [], 0
        if amount:
            yield deal(held)

    def meet(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for short, stretch, *packed in zip(*(batch.column(name).to_pylist() for name in names[1:]), strict=True):
                parts.append((np.frombuffer(short, np.uint32), np.frombuffer(stretch, np.uint64), *map(_restored, packed)))
        anchor, stretch, docs, first, size = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((docs, stretch, anchor))
        anchor, stretch, docs = anchor[order], stretch[order], docs[order]
        new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        new = new_anchor | np.concatenate(([True], stretch[1:] != stretch[:-1]))
        repeats = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1]
        different = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        for kind, pick in ((REPEATED, repeats), (BY_ANCHOR, ~repeats & (different > 1) & (different <= CROWDED)),
                           (BY_STRING, ~repeats & (different > CROWDED))):
            if pick.any():
                own = first[order[pick]]
                yield _bundled(kind, docs[pick], own, own + size[order[pick]], shards)

    kind = "shard long, anchors binary, stretches binary, docs binary, firsts binary, sizes binary"
    return texts.mapInArrow(send, kind).groupBy("shard").applyInArrow(meet, _RUNS)


def _sorted_out(marked: DataFrame, length: int, shards: int) -> DataFrame:
    """Bundles of runs that repeat, from texts with the runs to sort `by_anchor` and `by_string`."""
    names = ["shard", "docs", "starts", "bins", "segments"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def deal(held: list[tuple], segments: list[bytes]) -> Iterator[pa.RecordBatch]:
            hashes, docs, own = (np.concatenate(column) for column in zip(*held, strict=True))
            order, edges = _slices((hashes % np.uint64(shards)).astype(np.int64), shards)
            for k in np.flatnonzero(np.diff(edges)).tolist():
                members = order[edges[k]:edges[k + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k]), pa.array([_squeezed(docs[members])], pa.binary()), pa.array([_squeezed(own[members])], pa.binary()),
                    pa.array([(hashes[members] >> np.uint64(32)).astype(np.uint32).tobytes()], pa.binary()),
                    pa.array([_zipped(b"\xff".join([segments[m] for m in members.tolist()]))], pa.binary())], names=names)

        held, segments, amount = [], [], 0
        for rows, data, offsets in pieces(batches):
            first, end, hashes = anchors(data, offsets, length)
            kinds = np.zeros(len(data) + 1, np.int8)
            for kind, column in ((BY_ANCHOR, "by_anchor"), (BY_STRING, "by_string")):
                for start, runs in zip(offsets.tolist(), rows.column(column), strict=False):
                    for a, b in _pairs([runs.as_py()] if runs.is_valid else []).tolist():
                        kinds[start + a:start + b] = kind
            single = np.flatnonzero(kinds == BY_STRING)
            pick = kinds[first] == BY_ANCHOR
            hashes = np.concatenate((hashes[pick], stretch_hashes(data, single, single + length)))
            first, end = np.concatenate((first[pick], single)), np.concatenate((end[pick], single + 1)) + length - 1
            text, raw = np.searchsorted(offsets, first, "right") - 1, data.tobytes()
            held.append((hashes, rows.column("doc").to_numpy()[text], first - offsets[text]))
            segments += [raw[a:b] for a, b in zip(first.tolist(), end.tolist(), strict=True)]
            amount += int((end - first).sum())
            if amount >= HELD_BYTES:
                yield from deal(held, segments)
                held, segments, amount = [], [], 0
        if amount:
            yield from deal(held, segments)

    def sort(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, bins, segments = [], [], [], []
        for batch in batches:
            docs += map(_restored, batch.column("docs").to_pylist())
            starts += map(_restored, batch.column("starts").to_pylist())
            bins += batch.column("bins").to_pylist()
            for joined in batch.column("segments"):
                segments += _unzipped(joined.as_py()).split(b"\xff")
        owners, own, anchor = np.concatenate(docs), np.concatenate(starts), np.frombuffer(b"".join(bins), np.uint32)
        first, settled = settle_copies(segments, owners.tolist())
        found = [(owners[settled], own[settled], own[settled] + np.array([len(segments[k]) - length + 1 for k in settled], np.int64))]
        # Equal strings have equal anchors, so anchors are sorted in portions, and one stretch alone cannot repeat.
        first = np.array(first)[np.argsort(anchor[first], kind="stable")]
        edges = np.flatnonzero(np.concatenate(([True], anchor[first][1:] != anchor[first][:-1], [True])))
        first = first[np.repeat(np.diff(edges) > 1, np.diff(edges))]
        portion = np.cumsum([len(segments[k]) for k in first]) // SORT_BYTES
        closes = np.append(anchor[first][1:] != anchor[first][:-1], True)[:len(first)]
        cuts, reached = [0], 0
        for k in np.flatnonzero(closes).tolist():
            if portion[k] > reached or k == len(first) - 1:
                reached = portion[k]
                cuts.append(k + 1)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = first[a:b]
            segment, offset = repeated_starts([segments[k] for k in part], owners[part], length)
            start = own[part][segment] + offset
            found.append((owners[part][segment], start, start + 1))
        yield _bundled(REPEATED, *(np.concatenate(column) for column in zip(*found, strict=True)), shards)

    kind = "shard long, docs binary, starts binary, bins binary, segments binary"
    return marked.mapInArrow(send, kind).groupBy("shard").applyInArrow(sort, _RUNS)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per document.

    `kept` holds the bytes that remain. Strings are judged on the input, not on what is
    left, and never cross documents. A null text is empty, and texts shorter than
    `length` stay whole. Repeated rows of one doc_id do not count as smaller documents,
    so both keep their text. Rows without a doc_id come before all others. Extra columns
    are ignored. An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, -(-size // SHARD_BYTES))

    compared = stored(_by_document(_compared(rows, length, shards)))
    to_sort = compared.filter(F.col("kind") != REPEATED).groupBy("doc").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col("runs"))).alias(name)
        for kind, name in ((BY_ANCHOR, "by_anchor"), (BY_STRING, "by_string"))])
    # Both joins deal the texts out by document, which Spark does once.
    repeated = _by_document(_sorted_out(rows.join(to_sort, "doc"), length, shards))
    found = compared.filter(F.col("kind") == REPEATED).union(repeated).groupBy("doc").agg(F.collect_list("runs").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out = []
            for k, parts in enumerate(batch.column("runs")):
                text = data[offsets[k]:offsets[k + 1]]
                removed, spans = 0, 0
                if parts.is_valid:
                    first, end = _covered(_pairs(parts.as_py()), length)
                    removed, spans = int((end - first).sum()), len(first)
                    stay = np.concatenate(([0], end)), np.append(first, len(text))
                    text = b"".join(text[a:b].tobytes() for a, b in zip(*stay, strict=True))
                else:
                    text = text.tobytes()
                out.append((int(offsets[k + 1] - offsets[k]), removed, spans, hashlib.sha256(text).hexdigest(), text))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    done = rows.join(found, "doc", "left").mapInArrow(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return done.select(
        F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
