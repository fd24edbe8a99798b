"""Language-model scores from a hidden Markov model.

Word counts over all training texts give a smoothed unigram model. The hidden Markov
model says how much likelier than there each word is in every latent state, so it is a
proper distribution over texts of any words. Baum-Welch counts, added up over all
partitions, train the states. The first rounds tell apart only the most frequent words;
the last one counts every word of the corpus by state. Scaled transfer matrices are
multiplied to the exact likelihood of a text of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import lower_ascii, pieces, summed, word_hashes, word_spans
from .common import first_by_hash, stored

#: Words that shape the states in the first rounds, each as a symbol; all others are one further symbol.
SYMBOLS = 4096
#: The most frequent words travel to every task; what is known of the rest meets its texts in a join.
KNOWN_WORDS = (1 << 16) - 1
RARE = KNOWN_WORDS
END_HASH = 0x7E57
SMOOTHING = 0.1
SEGMENT = 64
#: Tokens that are worked on side by side, and tokens of one group of texts.
BLOCK, GROUP = 1 << 17, 1 << 20
#: Expected counts are added as integers of this fraction, so that reruns agree to the last bit.
FRACTION = 1 << 20
WORD_FRACTION = 1 << 8
#: Every word also counts as seen this often in the average mix of states.
PRIOR = 10.0
#: How much likelier a word is in a state than on average takes one byte: 128 for equal, 16 more for twice.
EQUAL, DOUBLE = 128, 16


def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, word hashes with an end after each text, first token of each text)."""
    for rows, data, offsets in pieces(batches):
        data = lower_ascii(data)
        starts, ends, text = word_spans(data, offsets)
        amount = np.bincount(text, minlength=rows.num_rows) + 1
        firsts = np.concatenate(([0], np.cumsum(amount)))
        hashes = np.empty(firsts[-1], np.uint64)
        last = np.zeros(firsts[-1], bool)
        last[firsts[1:] - 1] = True
        hashes[last], hashes[~last] = END_HASH, word_hashes(data, starts, ends)
        yield rows, hashes, firsts


def word_counts(texts: DataFrame) -> DataFrame:
    """(hash, count) of every distinct token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, _ in encoded(batches):
            found, amount = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(amount)], names=["hash", "count"])

    return texts.select("text").mapInArrow(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """The most frequent words, by descending count, and the corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    least: int
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        self.order = np.argsort(self.hashes)
        self.ascending = self.hashes[self.order]

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or RARE."""
        if not len(self.hashes):
            return np.full(len(hashes), RARE, np.uint16)
        at = np.minimum(np.searchsorted(self.ascending, hashes), len(self.hashes) - 1)
        return np.where(self.ascending[at] == hashes, self.order[at], RARE).astype(np.uint16)


def build_lexicon(counts: DataFrame, known_words: int = KNOWN_WORDS) -> Lexicon:
    totals = counts.agg(F.sum("count"), F.count("*")).first()
    # The least count that at most `known_words` words reach, from how many words have each count.
    least, reached = 1, 0
    for amount, number in counts.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).limit(known_words).collect():
        reached += number
        if reached > known_words:
            least = amount + 1
            break
    top = sorted(counts.filter(F.col("count") >= least).collect(), key=lambda row: (-row["count"], row["hash"]))
    return Lexicon(np.array([row["hash"] for row in top], np.int64).view(np.uint64),
                   np.array([row["count"] for row in top], np.int64), least, int(totals[0] or 0), int(totals[1]))


def encode_texts(docs: DataFrame, training: Column, lexicon: Lexicon) -> DataFrame:
    """(key, doc_id, learns, ranks, rare, places), one row per text, stored.

    `ranks` holds two bytes a token. `rare` holds the hashes of the distinct rare words, and
    `places` says for every rare token which of them it is.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, firsts in encoded(batches):
            ranks = lexicon.ranks(hashes)
            at = np.flatnonzero(ranks == RARE)
            text = np.searchsorted(firsts, at, side="right") - 1
            order = np.lexsort((hashes[at], text))
            word, owner = hashes[at][order], text[order]
            new = np.concatenate(([True], (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])))[:len(word)]
            every = np.arange(rows.num_rows + 1)
            bounds = np.searchsorted(owner[new], every)
            places = np.empty(len(at), np.uint32)
            places[order] = np.cumsum(new) - 1 - bounds[owner]
            columns = [_cut(ranks, firsts), _cut(word[new], bounds), _cut(places, np.searchsorted(text, every))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(name) for name in ("key", "doc_id", "learns")] + columns, names=names)

    names = ["key", "doc_id", "learns", "ranks", "rare", "places"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), "doc_id",
                        F.coalesce(training, F.lit(False)).alias("learns"), "text")
    return stored(keyed.mapInArrow(
        encode, f"key long, doc_id {kind}, learns boolean, ranks binary, rare binary, places binary"))


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per stretch between bounds."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())])


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in a row, and the bounds of each."""
    parts = column.to_pylist()
    lengths = np.array([len(part) for part in parts], np.int64) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(parts), kind), np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))


def _blocks(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """Rows in order, in slices of about BLOCK tokens."""
    sizes = np.cumsum([len(part) // 2 for part in rows.column("ranks").to_pylist()])
    ends = np.flatnonzero(np.diff(np.append(sizes // BLOCK, -1))) + 1 if len(sizes) else []
    first = 0
    for end in ends:
        yield rows.slice(first, end - first)
        first = end


@dataclass
class MarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbol by state
    share: np.ndarray  # of all tokens, by state


def segments(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into columns of SEGMENT token numbers, -1 behind the last, and the text of each column."""
    length = np.diff(firsts)
    amount = -(-length // SEGMENT)
    text = np.repeat(np.arange(len(length)), amount)
    table = np.full((amount.sum(), SEGMENT), -1)
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], length)
    table[np.repeat(np.cumsum(amount) - amount, length) + place // SEGMENT, place % SEGMENT] = np.arange(firsts[-1])
    return np.ascontiguousarray(table.T), text


def _opening(text: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], text[1:] != text[:-1]))[:len(text)]


def posteriors(model: MarkovModel, symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, expected moves, and the chance of every state at every token (state by token).

    Every segment is a sequence of its own. One that continues a text starts from the
    long-run distribution of states. Behind the end of a text every state is as good as
    any other, which changes nothing before it.
    """
    states = len(model.start)
    table, text = segments(firsts)
    opening = _opening(text)
    lasting = np.linalg.matrix_power(model.moves, 64).mean(axis=0)
    emits = np.vstack([model.emits, np.ones(states)]).T.astype(np.float32)
    chance = emits[:, np.append(symbols, len(model.emits))[table]]
    moves = model.moves.astype(np.float32)
    forward = np.empty_like(chance)
    now = np.where(opening, model.start[:, None], lasting[:, None]).astype(np.float32) * chance[:, 0]
    for t in range(SEGMENT):
        if t:
            now = (moves.T @ now) * chance[:, t]
        now /= now.sum(axis=0)
        forward[:, t] = now
    live = table >= 0
    backward, found = np.ones_like(now), np.zeros((states, states))
    for t in range(SEGMENT - 1, 0, -1):
        later = chance[:, t] * backward
        before = forward[:, t - 1].copy()
        forward[:, t] *= backward
        backward = moves @ later
        found += (before * (live[t] / (before * backward).sum(axis=0))) @ later.T
        backward /= backward.sum(axis=0)
    forward[:, 0] *= backward
    forward /= forward.sum(axis=0)
    result = np.empty((states, len(symbols)), np.float32)
    result[:, table[live]] = forward[:, live]
    return forward[:, 0, opening].sum(axis=1), model.moves * found, result


def expected_counts(model: MarkovModel, symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One Baum-Welch pass: expected starts, moves and emissions in one array."""
    start, moves, chances = posteriors(model, symbols, firsts)
    emits = np.stack([np.bincount(symbols, row, minlength=len(model.emits)) for row in chances], axis=1)
    return np.concatenate([start, moves.ravel(), emits.ravel()])


def updated(found: np.ndarray, states: int, prior: float = 5000.0) -> MarkovModel:
    """The model that the expected counts make likeliest.

    Every state also counts `prior` tokens of the overall mix, so a word that was seen in
    one state only stays possible in the others.
    """
    start, moves, emits = np.split(found, [states, states + states**2])
    start, moves, emits = start + 0.1, moves.reshape(states, states) + 0.1, emits.reshape(-1, states)
    by_state = emits.sum(axis=0) + 1
    share = emits.sum(axis=1, keepdims=True) + 0.5
    emits = emits + prior * share / share.sum()
    return MarkovModel(
        start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0), by_state / by_state.sum())


def first_model(symbols: np.ndarray, firsts: np.ndarray, states: int, rounds: int = 20) -> MarkovModel:
    """Start values from a bounded sample of texts: states that last, with random tastes."""
    chance = np.random.default_rng(5)
    share = np.bincount(symbols, minlength=SYMBOLS + 1) + 0.5
    emits = share[:, None] * chance.uniform(0.5, 1.5, (SYMBOLS + 1, states))
    moves = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    even = np.full(states, 1 / states)
    model = MarkovModel(even, moves, emits / emits.sum(axis=0), even)
    for _ in range(rounds if len(symbols) else 0):
        model = updated(expected_counts(model, symbols, firsts), states)
    return model


def _symbols(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ranks, firsts = _joined(column, np.uint16)
    return np.minimum(ranks, SYMBOLS), firsts


def train_states(learned: DataFrame, states: int = 6, rounds: int = 2, sample_rows: int = 500) -> MarkovModel:
    """Baum-Welch over all encoded texts. Only the start values come from a sample of `sample_rows` texts."""
    keyed = learned.select(F.xxhash64("doc_id", "ranks").alias("hash"), "ranks")
    sample = [row.ranks for row in first_by_hash(keyed, "hash", sample_rows).collect()]
    model = first_model(*_symbols(pa.array(sample, pa.binary())), states)
    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> np.ndarray:
            total = np.zeros(states + states**2 + states * (SYMBOLS + 1))
            for batch in batches:
                for rows in _blocks(batch):
                    total += expected_counts(model, *_symbols(rows.column("ranks")))
            return np.rint(total * FRACTION)

        found = summed(learned.select("ranks"), gather)
        if len(found):
            model = updated(found / FRACTION, states)
    return model


def word_tastes(learned: DataFrame, lexicon: Lexicon, model: MarkovModel) -> DataFrame:
    """(hash, count, tastes) of every word of the training texts, stored.

    The last Baum-Welch round: expected counts by word and state, added up in a shuffle.
    `tastes` packs one byte per state, which says how much likelier the word is there than
    on average.
    """
    states = len(model.start)
    fields = [f"state{k}" for k in range(states)]

    def merged(waiting: list[np.ndarray], hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        names, values = np.concatenate(hashes), np.concatenate(waiting, axis=1)
        order = np.argsort(names)
        names = names[order]
        at = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        return np.add.reduceat(values[:, order], at, axis=1), names[at]

    def rows_of(values: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        amounts = [np.rint(values[0]), *np.rint(values[1:] * WORD_FRACTION)]
        return pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), *[pa.array(a.astype(np.int64)) for a in amounts]], names=["hash", "count", *fields])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros((states + 1, KNOWN_WORDS + 1))
        waiting, hashes, size = [], [], 0
        for batch in batches:
            for rows in _blocks(batch):
                ranks, firsts = _joined(rows.column("ranks"), np.uint16)
                chances = posteriors(model, np.minimum(ranks, SYMBOLS), firsts)[2]
                known += [np.bincount(ranks, row, minlength=KNOWN_WORDS + 1) for row in (None, *chances)]
                rare, bounds = _joined(rows.column("rare"), np.uint64)
                if not len(rare):
                    continue
                places, firsts = _joined(rows.column("places"), np.uint32)
                word = places + np.repeat(bounds[:-1], np.diff(firsts))
                waiting.append(np.stack([np.bincount(word, row, minlength=len(rare))
                                         for row in (None, *chances[:, ranks == RARE])]).astype(np.float32))
                hashes.append(rare)
                size += len(rare)
                if size > 1 << 21:
                    values, names = merged(waiting, hashes)
                    waiting, hashes, size = [values], [names], len(names)
                    if size > 1 << 20:
                        yield rows_of(values, names)
                        waiting, hashes, size = [], [], 0
        if waiting:
            yield rows_of(*merged(waiting, hashes))
        seen = np.flatnonzero(known[0, :len(lexicon.hashes)])
        yield rows_of(known[:, seen], lexicon.hashes[seen])

    kind = ", ".join(f"{name} long" for name in ("hash", "count", *fields))
    sums = learned.select("ranks", "rare", "places").mapInArrow(gather, kind).groupBy("hash").agg(
        *[F.sum(name).alias(name) for name in ("count", *fields)])
    tastes = F.lit(0).cast("long")
    for k, (name, share) in enumerate(zip(fields, model.share.tolist(), strict=True)):
        times = (F.col(name) / WORD_FRACTION + PRIOR * share) / ((F.col("count") + PRIOR) * share)
        level = F.least(F.lit(255), F.greatest(F.lit(0), F.round(DOUBLE * F.log2(times)) + EQUAL))
        tastes = tastes.bitwiseOR(F.shiftleft(level.cast("long"), 8 * k))
    return stored(sums.select("hash", "count", tastes.alias("tastes")))


def state_masses(words: DataFrame, states: int) -> np.ndarray:
    """What the smoothed counts of all words, and of one never seen, add up to in every state."""
    level = lambda k: F.shiftrightunsigned("tastes", 8 * k).bitwiseAND(F.lit(255))
    times = [F.pow(F.lit(2.0), (level(k) - EQUAL) / DOUBLE) for k in range(states)]
    sums = words.agg(*[F.sum((F.col("count") + SMOOTHING) * t) for t in times]).first()
    return np.array([(value or 0.0) + SMOOTHING for value in sums])


def likelihoods(model: MarkovModel, chances: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Exact log10 likelihood of every text from the chance of each token in each state (state by token).

    Every segment becomes a scaled product of transfer matrices, all segments side by
    side; the forward vector of a text then runs over its segments.
    """
    states = len(model.start)
    table, text = segments(firsts)
    opening = _opening(text)
    padded = np.hstack([chances, np.ones((states, 1))])
    # The first token of a text is drawn from the start distribution, without a move.
    product = np.where(opening, np.eye(states)[:, :, None], model.moves[:, :, None]) * padded[:, table[0]]
    scale = np.zeros(len(text))
    for t in range(1, SEGMENT):
        product = np.matmul(model.moves.T, product)
        product *= padded[:, table[t]]
        if t % 8 == 7:
            top = product.max(axis=(0, 1))
            product /= top
            scale += np.log10(top)
    place = np.arange(len(text)) - np.flatnonzero(opening)[np.cumsum(opening) - 1] if len(text) else text
    forward = np.tile(model.start, (len(firsts) - 1, 1))
    total = np.zeros(len(firsts) - 1)
    order = np.argsort(place, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
        moved = np.einsum("ri,ijr->rj", forward[text[rows]], product[:, :, rows])
        size = moved.sum(axis=1)
        forward[text[rows]] = moved / size[:, None]
        total[text[rows]] += np.log10(size) + scale[rows]
    return total


def score_texts(
    docs: DataFrame, training: Column, states: int = 6, rounds: int = 3, known_words: int = KNOWN_WORDS
) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row, log10 probabilities.

    Learns from the rows where `training` holds, with up to eight states. A text is its
    words, lower-cased in A-Z, and one end; a null text is the end alone. Words never seen
    keep the smoothing share. Repeated rows are scored one by one. Extra columns are
    ignored. With nothing to learn from, every token is unknown. Up to `known_words`
    frequent words (at most KNOWN_WORDS) are at hand in every task, all others are joined.
    """
    lexicon = build_lexicon(stored(word_counts(docs.filter(training))), known_words)
    coded = encode_texts(docs, training, lexicon)
    learned = coded.filter("learns")
    model = train_states(learned, states, rounds - 1)
    words = word_tastes(learned, lexicon, model)
    masses = state_masses(words, states)
    mass = lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)
    equal = int.from_bytes(bytes([EQUAL] * 8), "little")
    top = {row["hash"]: row["tastes"] for row in words.filter(F.col("count") >= lexicon.least).collect()}
    known_tastes = np.array([top[name] for name in lexicon.hashes.view(np.int64).tolist()] + [0], np.int64)
    known_counts = np.append(lexicon.counts, 0)
    times = 2.0 ** ((np.arange(256) - EQUAL) / DOUBLE)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, bounds = _joined(batch.column("rare"), np.int64)
            amount = np.diff(bounds)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("key").to_numpy(), amount)), pa.array(rare),
                pa.array((np.arange(len(rare)) - np.repeat(bounds[:-1], amount)).astype(np.int32))],
                names=["key", "hash", "place"])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts, found = texts.sort_by("key"), found.sort_by("key")
        parts = []
        found_key = found.column("key").to_numpy()
        for rows in _blocks(texts):
            key = rows.column("key").to_numpy()
            ranks, firsts = _joined(rows.column("ranks"), np.uint16)
            places, rare_firsts = _joined(rows.column("places"), np.uint32)
            bounds = np.concatenate(([0], np.cumsum(rows.column("rare_words").to_numpy())))
            own = slice(*np.searchsorted(found_key, [key[0], key[-1] + 1]))
            at = bounds[np.searchsorted(key, found_key[own])] + found.column("place").to_numpy()[own]
            rare_counts, rare_tastes = np.zeros(bounds[-1], np.int64), np.full(bounds[-1], equal, np.uint64).view(np.int64)
            rare_counts[at] = found.column("count").to_numpy()[own]
            rare_tastes[at] = found.column("tastes").to_numpy()[own]
            rare = ranks == RARE
            common = np.where(rare, len(known_counts) - 1, ranks)
            counts, tastes = known_counts[common], known_tastes[common]
            word = places + np.repeat(bounds[:-1], np.diff(rare_firsts))
            counts[rare], tastes[rare] = rare_counts[word], rare_tastes[word]
            levels = tastes.view(np.uint8).reshape(-1, 8)
            chances = np.stack([(times / masses[k])[levels[:, k]] for k in range(states)])
            logs = np.add.reduceat(np.log10(counts + SMOOTHING), firsts[:-1])
            length = np.diff(firsts)
            parts.append(pa.table([
                rows.column("doc_id"), pa.array(length), pa.array(np.add.reduceat((counts > 0).astype(np.int64), firsts[:-1])),
                pa.array(logs - length * np.log10(mass)), pa.array(logs + likelihoods(model, chances, firsts))], names=names))
        return pa.concat_tables(parts)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    tokens = coded.agg(F.sum(F.octet_length("ranks"))).first()[0] or 0
    group = F.pmod(F.xxhash64("key"), F.lit(tokens // (2 * GROUP) + 1)).alias("group")
    texts = coded.select(group, "key", "doc_id", "ranks", "places", (F.octet_length("rare") / 8).cast("long").alias("rare_words"))
    found = coded.select("key", "rare").mapInArrow(spread, "key long, hash long, place int").join(words, "hash").select(
        group, "key", "place", "count", "tastes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
