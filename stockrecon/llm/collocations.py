"""Phrases whose words stand together far more often than chance, counted with weighted automata.

Every shard of words becomes an acyclic transducer: its sorted word windows share
prefixes as states, and each state carries how often its phrase occurs. Shards are cut
by ranges of prefixes and united range by range, adding the weights of equal paths. Both
parts of a phrase are looked up by composing the united paths with themselves.

Passes before that count words, and find which pairs and triples of words are frequent
at all. Those are kept as bits under their hashes in tables of fixed size, and windows
end where a triple is not frequent. Two hashes may share a bit, which only lets a window
run on; the counts that decide are of the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrays import lower_ascii, mixed, pieces, word_hashes
from .common import small_side, stored

#: Bits of each table of frequent words, pairs and triples: 8 MB, whatever the corpus holds.
TABLE_BITS = 1 << 26
#: Words of one shard transducer.
SHARD_WORDS = 3_000_000
#: Counts that a task holds before it adds up equal ones.
HELD_COUNTS = 2_000_000
#: Frequent pairs of words in one range of prefixes.
RANGE_PAIRS = 20_000

_INSIDE, _SPACE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = _SPACE
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK


class _Words(NamedTuple):
    """The words of some texts: their bytes, hash, row, and whether the next word is in the same piece of text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    joined: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    data = lower_ascii(data)
    kind = _KIND[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == _INSIDE
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    breaks = np.concatenate(([0], np.cumsum(kind == _BREAK, dtype=np.int64)))
    rows = np.searchsorted(offsets, starts, "right") - 1
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (breaks[starts[1:]] == breaks[ends[:-1]]) & (rows[1:] == rows[:-1])
    return _Words(data, starts, ends, word_hashes(data, starts, ends), rows, joined)


def _keys(words: _Words, rows: pa.RecordBatch) -> np.ndarray:
    """A hash of every word together with the language of its text."""
    return mixed(words.hashes ^ rows.column("lang_key").to_numpy().view(np.uint64)[words.rows])


def _strings(words: _Words) -> pa.Array:
    """The words as one Arrow array."""
    lengths = words.ends - words.starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    places = np.repeat(words.starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(words.data[places])])


def _longer(keys: np.ndarray, found: np.ndarray, words: _Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words from every word on, and which have both parts of one word less among `found`."""
    longer, possible = np.zeros_like(keys), np.zeros(len(keys), bool)
    if len(keys) >= size:
        longer[:1 - size] = mixed(keys[:1 - size] * np.uint64(3) + words.hashes[size - 1:])
        possible[:-1] = found[:-1] & found[1:] & words.joined[:-1]
    return longer, possible


def _frequent_runs(words: _Words, rows: pa.RecordBatch, tables: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the longest runs that the tables know, and for each size which words begin a frequent run."""
    keys = _keys(words, rows)
    found = [_holds(tables[0].value, keys)]
    for size, table in enumerate(tables[1:], 2):
        keys, possible = _longer(keys, found[-1], words, size)
        found.append(possible & _holds(table.value, keys))
    return keys, found


def _holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(TABLE_BITS - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _united(parts: Iterator[pa.RecordBatch], whole: bool = False) -> Iterator[pa.RecordBatch]:
    """The same counts `n` with those of equal rows added up; unless `whole`, only as far as memory allows."""
    held: list[pa.RecordBatch] = []
    rows, limit = 0, HELD_COUNTS

    def added() -> pa.Table:
        table = pa.Table.from_batches(held)
        keys = [name for name in table.column_names if name != "n"]
        sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns([*keys, "n"]).select(table.column_names)

    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= limit:
            table = added()
            held, rows = table.to_batches(), table.num_rows
            limit = max(HELD_COUNTS, 2 * rows)
            if rows >= HELD_COUNTS // 2 and not whole:
                yield from held
                held, rows = [], 0
    if held:
        yield from added().to_batches()


def _table(keys: DataFrame) -> np.ndarray:
    """The table of bits of all given keys."""
    slot = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1))
    bits = (
        keys.groupBy(F.shiftright(slot, 6).alias("entry"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast((key & {TABLE_BITS - 1}) & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[bits["entry"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def transducer(paths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """States of the acyclic automaton that reads the rows of `paths`, one depth after another.

    A row holds the labels of one path, closed by -1 where it is shorter. Rows are sorted,
    so that each adds states only beyond the prefix it shares with the row before. Yields
    (paths to the states of a depth, how many rows pass through each).
    """
    paths = paths[np.lexsort(paths.T[::-1])]
    new = np.zeros(len(paths), bool)
    new[:1] = True
    for depth in range(paths.shape[1]):
        new[1:] |= paths[1:, depth] != paths[:-1, depth]
        firsts = np.flatnonzero(new)
        exists = paths[firsts, depth] >= 0
        yield paths[firsts[exists], :depth + 1], np.diff(np.append(firsts, len(paths)))[exists]


def _phrases(shard: list[tuple[pa.Array, _Words, np.ndarray]], longest: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """(range, lang, size, phrase, n) for every state of the transducer of a shard that two words or more lead to.

    The first two words decide the range of a phrase.
    """
    langs = pa.chunked_array([lang for lang, _, _ in shard]).combine_chunks().dictionary_encode()
    words = pa.chunked_array([_strings(words) for _, words, _ in shard]).combine_chunks().dictionary_encode()
    runs = np.concatenate([run for _, _, run in shard])
    labels = words.indices.to_numpy()
    hashes = np.zeros(len(words.dictionary), np.uint64)
    hashes[labels] = np.concatenate([words.hashes for _, words, _ in shard])
    starts = np.flatnonzero(runs > 1)
    paths = np.full((len(starts), longest + 1), -1, np.int32)
    paths[:, 0] = langs.indices.to_numpy()[starts]
    for depth in range(longest):
        reached = runs[starts] > depth
        paths[reached, depth + 1] = labels[starts[reached] + depth]
    for depth, (states, counts) in enumerate(transducer(paths)):
        if depth < 2:
            continue
        parts = [words.dictionary.take(pa.array(states[:, k])) for k in range(1, depth + 1)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
        places = mixed(hashes[states[:, 1]] * np.uint64(3) + hashes[states[:, 2]]) % np.uint64(ranges)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places.astype(np.int32)), langs.dictionary.take(pa.array(states[:, 0])),
             pa.array(np.full(len(states), depth, np.int32)), phrase.cast(pa.binary()), pa.array(counts)],
            names=["range", "lang", "size", "phrase", "n"])


def _by_range(states: pa.RecordBatch) -> pa.RecordBatch:
    """One row per range that holds all its states as lists."""
    states = states.sort_by("range")
    places = states.column("range").to_numpy()
    firsts = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(firsts, len(places)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, column) for column in states.columns[1:]]
    return pa.RecordBatch.from_arrays([pa.array(places[firsts]), *lists], names=states.schema.names)


def phrase_counts(docs: DataFrame, longest: int = 5, at_least: int = 100) -> DataFrame:
    """(lang, size, phrase, n): every phrase of up to `longest` words that occurs `at_least` times in a language.

    The row of size 0 counts all words of the language.
    """
    context = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col("text"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counts() -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in pieces(batches):
                words = _words(data, offsets)
                names = _strings(words).dictionary_encode()
                langs = rows.column("lang").dictionary_encode().indices.to_numpy()[words.rows]
                pairs = names.indices.to_numpy() + langs * (np.int64(1) << 32)
                _, firsts, repeats = np.unique(pairs, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(words.rows[firsts])),
                     names.dictionary.take(names.indices.take(pa.array(firsts))).cast(pa.binary()),
                     pa.array(_keys(words, rows)[firsts].view(np.int64)), pa.array(repeats)], names=["lang", "phrase", "key", "n"])
        return _united(counts())

    # Words that are too rare keep only their part in the total of the language.
    vocabulary = texts.mapInArrow(single, "lang string, phrase binary, key long, n long").groupBy("lang", "phrase").agg(
        F.first("key").alias("key"), F.sum("n").alias("n"))
    vocabulary = stored(
        vocabulary.groupBy("lang", F.when(F.col("n") >= at_least, F.col("phrase")).alias("phrase"))
        .agg(F.first("key").alias("key"), F.sum("n").alias("n")))
    tables = [context.broadcast(_table(vocabulary.filter("phrase is not null")))]

    def counted_runs(known: list) -> DataFrame:
        """(key, n) of the runs one word longer than those the tables know."""
        def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def counts() -> Iterator[pa.RecordBatch]:
                for rows, data, offsets in pieces(batches):
                    words = _words(data, offsets)
                    keys, found = _frequent_runs(words, rows, known)
                    keys, possible = _longer(keys, found[-1], words, len(known) + 1)
                    repeated, repeats = np.unique(keys[possible], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(repeated.view(np.int64)), pa.array(repeats)], names=["key", "n"])
            return _united(counts())
        return texts.mapInArrow(runs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))

    for _ in range(2):
        tables = [*tables, context.broadcast(_table(counted_runs(tables).filter(F.col("n") >= at_least)))]

    ranges = 1 + int(np.bitwise_count(tables[1].value).sum()) // RANGE_PAIRS

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def states() -> Iterator[pa.RecordBatch]:
            shard: list[tuple[pa.Array, _Words, np.ndarray]] = []
            held = 0
            for rows, data, offsets in pieces(batches):
                words = _words(data, offsets)
                _, found = _frequent_runs(words, rows, tables)
                runs = sum(size.astype(np.int8) for size in found)
                for _ in range(longest - len(found)):
                    runs[:-1] = np.where(found[-1][:-1], runs[1:] + 1, runs[:-1])
                shard.append((rows.column("lang").take(pa.array(words.rows)), words, np.minimum(runs, longest)))
                held += len(runs)
                if held >= SHARD_WORDS:
                    yield from _phrases(shard, longest, ranges)
                    shard, held = [], 0
            if held:
                yield from _phrases(shard, longest, ranges)
        return map(_by_range, _united(states()))

    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "size", "phrase", "n"]
        parts = (pa.RecordBatch.from_arrays([batch.column(name).flatten() for name in names], names=names) for batch in batches)
        for states in _united(parts, whole=True):
            yield states.filter(pc.greater_equal(states.column("n"), at_least))

    phrases = (
        texts.mapInArrow(automata, "range int, lang array<string>, size array<int>, phrase array<binary>, n array<long>")
        .groupBy("range").applyInArrow(union, "lang string, size int, phrase binary, n long"))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit(0).alias("size"), F.lit(b"").alias("phrase"), "n")
    single_words = vocabulary.filter("phrase is not null").select("lang", F.lit(1).alias("size"), "phrase", "n")
    return phrases.union(single_words).union(totals).withColumn("phrase", F.col("phrase").cast("string"))


def mine_phrases(docs: DataFrame, longest: int = 5, at_least: int = 100, absorbed: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of every language by how much more often their parts meet than by chance.

    Texts are lower-cased (A to Z), split into pieces at `. , ; : ! ?` and line ends, and
    into words at spaces and tabs. A phrase of 2 to `longest` words that occurs a times is
    cut where floor(1000 * a * n / (l * r)) is least: n counts all words of the language,
    l and r the first part and the rest. A phrase inside a longer one that occurs at least
    `absorbed` percent as often is left out. Returns lang, rank, phrase, a, l, r, n, score;
    ties go to the more frequent phrase, then by its bytes.

    Null languages count as `und`; null and empty texts hold no words; repeated rows count
    each time. Columns other than lang and text are not read.
    """
    counts = stored(phrase_counts(docs, longest, at_least))
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("total"))
    counts = counts.filter("size > 0")
    phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))

    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.expr("explode(sequence(1, size - 1))").alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(part.format("1", "k")).alias("first"),
                       F.expr(part.format("k + 1", "size - k")).alias("rest"))
    lookup = small_side(counts)
    scored = (
        cuts.join(lookup.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(lookup.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(small_side(totals), "lang")
        .withColumn("score", F.expr(
            "(1000BD * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    )

    inner = "explode(flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1), s -> {})))) as phrase"
    longer = (phrases.filter("size > 2").select("lang", F.col("n").alias("longer"), F.expr(inner.format(part.format("s", "w"))))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("cut.a")))
        .select("lang", "phrase", "cut.*")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
