"""Every corpus operator against a plain model of what it promises."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from stockrecon.llm import (
    decontamination,
    language,
    language_model,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from stockrecon.llm.common import first_by_hash
from tests.llm.rows import SCHEMA, documents, texts_of


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_orders_suffixes():
    chance = np.random.default_rng(1)
    for _ in range(200):
        text = chance.integers(0, chance.integers(1, 5), chance.integers(0, 40)).astype(np.uint8)
        assert suffix_dedup.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_common_prefixes_are_exact():
    text = np.frombuffer(b"banana bandana banana band", np.uint8)
    order = suffix_dedup.suffix_array(text)
    shared = suffix_dedup.common_prefixes(text, order, 12)
    raw = text.tobytes()
    for a, b in itertools.pairwise(order.tolist()):
        length = next((k for k in range(12) if raw[a + k:a + k + 1] != raw[b + k:b + k + 1] or not raw[a + k:]), 12)
        assert shared[b] == length


def removed_plainly(docs, length: int = 50) -> list[tuple]:
    expected, seen, by_id = [], set(), defaultdict(list)
    for number, text in texts_of(docs):
        by_id[number].append(text.encode())
    for number in sorted(by_id):
        for data in by_id[number]:
            gone = np.zeros(len(data), bool)
            for k in range(len(data) - length + 1):
                if data[k:k + length] in seen:
                    gone[k:k + length] = True
            spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            expected.append((number, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        seen |= {data[k:k + length] for data in by_id[number] for k in range(len(data) - length + 1)}
    return sorted(expected)


def test_repeated_strings_are_removed(docs, nothing):
    found = suffix_dedup.remove_repeats(docs).drop("kept").collect()
    assert sorted(map(tuple, found)) == removed_plainly(docs)
    assert suffix_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("crowded", [3, 2000])
def test_common_phrases_in_different_surroundings(spark, monkeypatch, crowded):
    """A phrase of 38 bytes stands in a third of all documents; some share what is around it, too."""
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    monkeypatch.setattr(suffix_dedup, "HELD_STRETCHES", 500)
    monkeypatch.setattr(suffix_dedup, "HELD_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 9000)
    chance = random.Random(3)
    letters = lambda amount: "".join(chance.choices("abcdefg ", k=amount))
    around = [letters(15) for _ in range(6)]
    rows = []
    for number in range(300):
        phrase = f"{chance.choice([*around, letters(15)])}this phrase stands in very many texts.{chance.choice([*around, letters(15)])}"
        rows.append((number, letters(60) + (phrase if number % 3 == 0 else letters(70)) + letters(60)))
    rows += [(301, rows[3][1]), (302, "x" + rows[3][1][5:]), (303, "é" * 200), (304, "é" * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = suffix_dedup.remove_repeats(docs).drop("kept").collect()
    assert sorted(map(tuple, found)) == removed_plainly(docs)
    assert 20 < sum(row.n_removed > 0 for row in found) < 200


def test_quality_counts_and_outliers(spark, docs, nothing):
    rows = quality_rules.judge_quality(docs, least=5).collect()
    texts = dict(texts_of(docs))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]])
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(inside))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    # Forty like texts and one full of signs, all of one group.
    plain = [(k, " ".join(f"word{((k + 1) * j) % 97}" for j in range(1, 60 + k))) for k in range(40)]
    odd = spark.createDataFrame([*plain, (99, " ".join(f"w{j}###" for j in range(80)))], "doc_id long, text string")
    judged = quality_rules.judge_quality(odd.withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")}))
    assert {row["doc_id"] for row in judged.filter("NOT kept").collect()} == {99}
    assert quality_rules.judge_quality(nothing).count() == 0


def test_small_groups_are_judged_too(spark):
    # Invented texts: every source holds one or two documents; Finnish has too few for a pool of its own.
    plain = lambda k: " ".join(f"word{((k + 1) * j) % 97}" for j in range(1, 60 + k))
    odd = " ".join(f"w{j}###" for j in range(80))
    rows = [(k, plain(k), "en", f"site{k // 2}") for k in range(40)]
    rows += [(50, odd, "en", "site3"), (60, plain(5), "fi", "a"), (61, odd, "fi", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = quality_rules.judge_quality(table).collect()
    assert len(judged) == len(rows)
    assert all(row["distance"] is not None for row in judged)
    assert {row["doc_id"] for row in judged if not row["kept"]} == {50, 61}


def test_simhash_components_match_all_pairs(docs, nothing):
    def mark(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {number: mark(text) for number, text in texts_of(docs)}
    root = {number: number for number in marks}
    for _ in marks:
        for a, b in itertools.combinations(sorted(marks), 2):
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {
        (n, f"{marks[n]:016x}", root[n]) for n in marks}
    assert len(found) == docs.count()
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*root.values()})
    assert simhash.without_near_duplicates(nothing).count() == 0


def test_different_texts_under_one_id_stay(spark):
    texts = [" ".join(f"{word}{k}" for k in range(30)) for word in ("river", "stone", "horse", "cloud")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[0]), (7, texts[2]), (7, texts[3]), (8, texts[1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.without_near_duplicates(table).collect()
    assert {tuple(row) for row in kept} == {(None, texts[0]), (7, texts[2]), (7, texts[3]), (8, texts[1])}
    assert len(kept) == 4


def test_gray_tree_finds_close_values():
    chance = np.random.default_rng(2)
    base = chance.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = np.concatenate([base, base ^ np.uint64(1), base ^ np.uint64(5), base ^ np.uint64(1 << 30)])
    values = np.unique(near)
    values = values[np.argsort(simhash.gray_rank(values))]
    pairs = {(int(a), int(b)) for x, y in simhash.close_pairs(values, 21, 2) for a, b in zip(x, y, strict=True)}
    expected = {(a, b) for a, b in itertools.combinations(range(len(values)), 2)
                if int(values[a] ^ values[b]).bit_count() <= 2 and values[a] >> np.uint64(43) == values[b] >> np.uint64(43)}
    assert pairs == expected


def test_languages_are_told_apart(docs, nothing):
    model = language.train(docs.filter("doc_id % 4 <> 1"))
    found = language.identify(docs, model).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    for row in found:
        if re.search(r"[^\W\d_]", row["text"] or ""):
            assert row["lang"] is None or row["lang_pred"] == row["lang"]
            assert 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert language.with_known_language(docs, model).columns == docs.columns
    empty = language.train(nothing)
    assert {r["lang_pred"] for r in language.identify(docs, empty).collect()} == {"und"}


def test_rare_languages_are_learned(spark, docs):
    # Invented Finnish-like prose, six documents among 30,000.
    stock = "joki oli kylmä ja vanha silta sen yli kivet joita kukaan ei voinut siirtää ilman hevosta".split()
    rare = spark.createDataFrame([(10**6 + k, " ".join(stock[k:] + stock[:k]), "fi") for k in range(6)],
                                 "doc_id long, text string, lang string")
    many = docs.filter("length(text) > 30 AND lang IS NOT NULL").crossJoin(spark.range(600).withColumnRenamed("id", "copy"))
    many = many.select((F.col("doc_id") + 100 * F.col("copy")).alias("doc_id"), "text", "lang")
    model = language.train(many.union(rare))
    assert model.languages == ["de", "en", "fi"]
    assert {row["lang_pred"] for row in language.identify(rare, model).collect()} == {"fi"}


def test_quality_model_learns_labels(spark, docs, nothing):
    junk = docs.select((F.col("doc_id") + 1000).alias("doc_id"), F.regexp_replace("text", " ", "%% ").alias("text"))
    both = docs.select("doc_id", "text").union(junk).filter("length(text) > 30")
    labels = both.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    scored = quality_model.score_quality(both, labels.filter("doc_id % 3 <> 1")).filter("doc_id % 3 = 1").collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] < 1000) for row in scored)
    assert {r["score"] for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_quality(nothing, labels).count() == 0


def test_language_model_scores(docs, nothing):
    def tokens(text: str) -> list:
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), None]

    learned = [text for number, text in texts_of(docs) if number % 5]
    counts = Counter(token for text in learned for token in tokens(text))
    total, mass = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    texts = dict(texts_of(docs))
    training = F.col("doc_id") % 5 != 0
    joined = language_model.score_texts(docs, training, states=2, rounds=2, known_words=7).collect()  # most words are joined
    for row in language_model.score_texts(docs, training, states=2, rounds=1).collect() + joined:
        own = tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts.get(t, 0) + 0.1) / mass) for t in own))
        assert row["score"] < 0
    for row in language_model.score_texts(docs, training, states=1, rounds=1, known_words=7).collect():
        assert row["score"] == pytest.approx(row["base_score"])  # one state is the unigram model
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_samples_are_the_lowest_hashes(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("key"), "id").repartition(40)
    expected = sorted(tuple(row) for row in rows.collect())
    for number in (0, 1, 300, 4999, 6000):
        assert [tuple(row) for row in first_by_hash(rows, "key", number).collect()] == expected[:number]
    assert first_by_hash(rows.limit(0), "key", 5).count() == 0


def random_states(chance: np.random.Generator, states: int, symbols: int) -> language_model.MarkovModel:
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(chance.uniform(0.1, 1, shape))
    return language_model.MarkovModel(share(states), share(states, states), share(states, symbols).T, share(states))


def test_likelihood_is_the_sum_over_all_state_paths():
    chance = np.random.default_rng(3)
    model = random_states(chance, 3, 6)
    texts = [chance.integers(0, 6, n) for n in (1, 4, 64, 65, 150)]
    found = language_model.likelihoods(model, model.emits[np.concatenate(texts)].T, np.cumsum([0, *map(len, texts)]))
    for text, value in zip(texts, found, strict=True):
        forward = model.start * model.emits[text[0]]
        for symbol in text[1:]:
            forward = forward @ model.moves * model.emits[symbol]
        assert value == pytest.approx(math.log10(forward.sum()))


def test_expected_counts_add_up_all_state_paths():
    chance = np.random.default_rng(4)
    model = random_states(chance, 2, 3)
    texts = [chance.integers(0, 3, n) for n in (1, 2, 7, 9)]
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        weights = np.array([model.start[p[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(p))
                            * math.prod(model.emits[w, k] for w, k in zip(text, p, strict=True)) for p in paths])
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            start[path[0]] += weight
            for a, b in itertools.pairwise(path):
                moves[a, b] += weight
            for word, state in zip(text, path, strict=True):
                emits[word, state] += weight
    found = language_model.expected_counts(model, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert found == pytest.approx(np.concatenate([start, moves.ravel(), emits.ravel()]), rel=1e-4)


def test_mix_meets_its_targets(spark, nothing):
    rows = [(k, source, " ".join(["w"] * (k % 9 + 1))) for k, source in enumerate(
        ["a"] * 300 + ["b"] * 300 + ["c"] * 30 + [None] * 200)]
    table = spark.createDataFrame([*rows, (900, "a", None), (901, "empty", "")], "doc_id long, source string, text string")
    mixed = mixing.mix(table)
    totals = {r["source"]: r for r in mixed.groupBy("row.source").agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    weight = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2], strict=True))
    target, free = {}, set(weight)
    while True:
        left = sum(r["size"] for r in totals.values()) - sum(target.values())
        now = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if now[s] > 3 * totals[s]["size"]}
        if not over:
            target |= now
            break
        target |= {s: 3 * totals[s]["size"] for s in over}
        free -= over
    for source, row in totals.items():
        assert row["target"] == pytest.approx(target[source])
        assert abs(row["taken"] - target[source]) <= 9
    assert mixed.filter("taken > 3 * size").count() == 0
    assert mixing.mixed_documents(table).columns == table.columns
    assert mixing.mix(nothing).count() == 0


def test_targets_of_many_sources_match_a_plain_sharing_out(spark):
    chance = random.Random(3)
    sizes = {f"s{k:04}": int(chance.paretovariate(0.6)) - (k % 50 == 0) for k in range(1500)}
    for weights, most in (((5, 2, 1), 3), ((0.1, 0.7), 1.5), ((1,), 1)):
        weight = {name: weights[k % len(weights)] for k, name in enumerate(sorted(sizes))}
        left, share, target = sum(sizes.values()), sum(weight.values()), {}
        for name in sorted(sizes, key=lambda s: most * sizes[s] / weight[s]):
            target[name] = min(most * sizes[name], left * weight[name] / share)
            left, share = left - target[name], max(share - weight[name], 1e-9)
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table, weights, most).collect()}
        assert found == pytest.approx(target, rel=1e-6)


def test_shards_are_even_and_stable(docs, nothing):
    rows = sharding.assign_shards(docs).collect()
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row["slot"])
    assert len(rows) == docs.count()
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.assign_shards(nothing).count() == 0
    counts = {cell: 7 for cell in range(1 << sharding.CELL_BITS)}
    home = lambda n: {(c, r): s for c, a, b, s, _ in sharding.plan_cells(counts, n) for r in range(a, b)}
    eight, nine = home(8), home(9)
    assert sum(eight[k] != nine[k] for k in eight) < 0.3 * len(eight)


def test_changed_parameters_are_still_leaks(spark, docs, nothing):
    item = "A train with Anna leaves the town at 12 km from the sea, and Anna counts 12 gulls on 3 roofs"
    # Anna becomes Boris and the numbers change alike; in the second text one of two equal numbers differs.
    changed = item.replace("Anna", "Boris").replace("12", "45").replace(" km", " miles")
    torn = item.replace("12 gulls", "13 gulls").replace("with Anna", "with Clara").replace("3 roofs", "4 roofs")
    texts = spark.createDataFrame(
        [(1, f"Before it. {item} and more"), (2, f"Well. {changed}"), (3, torn), (4, "Nothing of it at all, just words in a row"),
         (5, None), (5, ""), (1, f"Before it. {item} and more")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["same_values"]) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(1, 1, True), (2, 1, False)}
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(texts, benchmark).collect()) == [3, 4, 5, 5]
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_are_found_in_running_text(spark):
    item = "What is the capital of France?"
    texts = spark.createDataFrame(
        [(1, f"Then he asked {item} and left"), (2, f"A heading\n{item}\nParis"), (3, f"So. {item}"),
         (4, "He asked What was the capital of France? and left")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {(r["doc_id"], r["similarity"], r["same_values"]) for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(1, 1.0, True), (2, 1.0, True), (3, 1.0, True)}


def test_items_below_a_window_count_word_for_word(spark):
    items = {1: "Who wrote Hamlet?", 2: "Define entropy.", 3: "Yes", 4: "", 5: None, 6: "Is 7 prime?"}
    texts = {1: "They asked: who wrote Hamlet? Nobody knew.", 2: "Who never wrote Hamlet", 3: "define\n(entropy)", 4: "Yes", 5: None,
             6: "Is 8 prime?", 7: "hamlet", 8: "Is 7 prime? Who wrote Hamlet?"}
    found = decontamination.find_leaks(
        spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string"),
        spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")).collect()
    words = lambda text: f" {' '.join(re.findall(r'[a-z0-9]+', (text or '').lower()))} "
    expected = [(d, i) for d, text in texts.items() for i, item in items.items()
                if len(words(item).split()) > 1 and words(item) in words(text)]
    assert sorted((row["doc_id"], row["item_id"]) for row in found) == sorted(expected)


def test_items_are_found_in_any_punctuation(spark):
    item = "What is the capital of France?"
    around = ['He asked: "{}"', "({})", "\u201c{}\u201d he said", "'{}', and so on", "Say \u00ab{}\u00bb.", "[{}] 5.", "so, {}!", "{}"]
    texts = [(k, frame.format(text)) for k, (frame, text) in enumerate((f, t) for f in around for t in (item, item[:-1]))]
    texts += [(99, "What is the price of bread in the capital?"), (98, "5.- (3.5) .5 a.b What is the capital, of 7, France?")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(row["doc_id"], row["same_values"]) for row in found} == {(k, True) for k in range(2 * len(around))}


def test_shards_of_rows_with_maps(spark, docs):
    rows = docs.withColumn("place", F.create_map("lang", "source")).filter("lang IS NOT NULL")
    placed = sharding.assign_shards(rows, shards=3).select("row.doc_id", "shard", "slot").collect()
    counts = Counter(row["shard"] for row in placed)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert {(row["shard"], row["slot"]) for row in placed} == {(shard, slot) for shard in counts for slot in range(counts[shard])}


def test_archived_pages_that_never_end(monkeypatch):
    """Made-up cut-off pages take linear time, and a small body that unpacks to very much is marked unreadable."""
    for part in ('"', "'", "<a ", "<a href=' ", "<title>", "<!", "<script ", "= "):
        start = time.perf_counter()
        made = warc.derived_records({}, f"HTTP/1.1 200 OK\r\n\r\n<p>text</p><a x={part * 20_000}".encode())
        assert time.perf_counter() - start < 1 and made[1][1].startswith(b"text")
    monkeypatch.setattr(warc, "MOST_UNPACKED", 100_000)
    for name, body in (("gzip", gzip.compress(b"x" * 100_001)), ("br", pa.compress(b"x" * 100_001, codec="brotli", asbytes=True))):
        made = warc.derived_records({}, f"HTTP/1.1 200 OK\r\nContent-Encoding: {name}\r\n\r\n".encode() + body)
        assert len(made) == 1 and b"payload-unreadable: yes\r\n" in made[0][1]


def test_archive_records_round_trip(spark):
    page = ("<html><head><title>A &amp; B</title><script>var x='<p>';</script></head><body><p>One <b>two</b></p>"
            "<!-- no --><div>three&nbsp;four</div><a href='/next?a=1&amp;b=2'>more</a></body></html>")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nETag: 7\r\n\r\n{page}".encode()
    named = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://example.org/a/",
             "WARC-Date": "2025-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC"}
    binary = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    records = spark.createDataFrame(
        [(named, bytearray(block)), (named, None), ({"WARC-Type": "request"}, bytearray(b"GET /")), (None, None),
         ({"WARC-Type": "response"}, bytearray(binary))], "headers map<string,string>, block binary")
    rows = warc.derive(records).collect()
    assert len(rows) == 5
    data = b"".join(bytes(row["record"]) for row in rows)
    parsed = list(warc.parse_records(data))
    assert [(h, b) for h, b in parsed] == [(row["headers"], bytes(row["block"])) for row in rows]
    meta, text = parsed[0], parsed[1]
    assert text[1].decode() == "One two\nthree four\nmore"
    assert text[0]["WARC-Refers-To"] == meta[0]["WARC-Refers-To"] == "<urn:uuid:1>"
    assert text[0]["WARC-Concurrent-To"] == meta[0]["WARC-Record-ID"]
    assert b"title: A & B\r\n" in meta[1] and b"source-warc-payload-digest: sha1:ABC\r\n" in meta[1]
    assert b"http-etag: 7\r\n" in meta[1] and b"outlink: http://example.org/next?a=1&b=2\r\n" in meta[1]
    assert all(h["WARC-Block-Digest"] == warc.digest(b) for h, b in parsed)


def test_packed_responses_are_unpacked():
    page = b"<title>One</title><p>two three</p><a href='/x'>four</a>"
    chunks = lambda data: b"".join(b"%x;n=1\r\n%s\r\n" % (len(data[k:k + 9]), data[k:k + 9]) for k in range(0, len(data), 9)) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    packed = [
        ("Transfer-Encoding: chunked", chunks(page)),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks(gzip.compress(page))),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", page),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        ("Content-Encoding: br", pa.compress(page, codec="brotli", asbytes=True)),
    ]
    for head, body in packed:
        made = warc.derived_records({"WARC-Target-URI": "http://example.org/"}, f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)
        assert [made[0][1].count(part) for part in (b"title: One\r\n", b"outlink: http://example.org/x\r\n")] == [1, 1], head
        assert made[1][1] == b"two three\nfour"
    # Made-up broken bodies: an unknown coding, and bytes that are no such stream.
    for head, body in (("compress", page), ("br", b"\xff\xfe no stream"), ("deflate", b"\xff\xfe no stream")):
        made = warc.derived_records({}, f"HTTP/1.1 200 OK\r\nContent-Encoding: {head}\r\n\r\n".encode() + body)
        assert len(made) == 1 and b"payload-unreadable: yes\r\n" in made[0][1]
