"""The dataset manifest, phrase mining and page texts against plain models of them."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import collocations, html_text, merkle
from tests.llm.rows import SCHEMA, documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over some nodes, and for each the hashes beside its way up."""
    beside, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for number, place in enumerate(places):
            first = place // 16 * 16
            beside[number] += "".join(nodes[first:place] + nodes[place + 1:first + 16])
            places[number] = place // 16
        nodes = [sha(*nodes[first:first + 16]) for first in range(0, len(nodes), 16)]
    return nodes[0], beside


def plain_manifest(rows) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)), row["doc_id"]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda member: member[0])
        trees.append(tree([key[2] for key, _ in groups[name]]))
    root, over = tree([subroot for subroot, _ in trees])
    return sorted(
        ((doc_id, key[2], subroot, root, sha(beside + above))
         for name, (subroot, paths), above in zip(names, trees, over, strict=True)
         for (key, doc_id), beside in zip(groups[name], paths, strict=True)), key=repr)


def test_manifest_matches_a_plain_tree(spark):
    """One source of 5,000 rows (two steps of blocks), one of 17, one of 256, and small odd ones."""
    rows = [(n, f"Text {n}", "en", "big" if n < 5000 else "seventeen" if n < 5017 else "full" if n < 5273 else f"ü{n}", n)
            for n in range(5300)]
    rows += [(None, None, None, None, None), (None, "A", None, None, None), (7, "Text 7", "en", "big", 7), (7, "other", "en", "big", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("place", F.create_map(F.lit("a"), F.lit("b"))).withColumn("tree", F.lit(1))
    tampered = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.verify_copies(docs.withColumn("received", tampered)).collect()
    assert sorted((tuple(row)[:5] for row in got), key=repr) == plain_manifest(docs.collect())
    assert all(row.verified == (row.folded_root == row.root) for row in got)
    wrong = Counter(row.doc_id for row in got if not row.verified)
    assert wrong == Counter(n for n, text, *_ in rows if n is not None and n % 3 == 0 and text != text.lower())


def test_manifest_keeps_whole_rows_and_takes_no_rows(spark):
    docs = documents(spark)
    leaf = merkle.digest(F.col("doc_id"), F.col("text"))
    proofs = merkle.manifest(docs, F.col("source"), F.col("doc_id"), leaf)
    assert sorted(map(repr, (row.row for row in proofs.collect()))) == sorted(map(repr, docs.collect()))
    assert proofs.filter(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    assert merkle.verify_copies(spark.createDataFrame([], SCHEMA + ", received string")).isEmpty()


def plain_phrases(rows, longest: int, at_least: int, absorbed: int, top: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, min(longest, len(words) - i) + 1))
    out = []
    for lang, counts in found.items():
        frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= at_least}
        longer = Counter()
        for phrase, a in frequent.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        longer[phrase[i:j]] = max(longer[phrase[i:j]], a)
        ranked = []
        for phrase, a in frequent.items():
            if phrase in longer and 100 * longer[phrase] >= absorbed * a:
                continue
            score, k = min((1000 * a * total[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "at_least", "absorbed", "top"), [(5, 6, 100, 2000), (3, 2, 60, 25)])
def test_phrases_match_plain_counts(spark, monkeypatch, longest, at_least, absorbed, top):
    """Also with shards so small that every phrase is counted in many of them."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    monkeypatch.setattr(collocations, "HELD_COUNTS", 40)
    chance = random.Random(8)
    stock = "The the river, old bridge. of stones é! ZÜ x a\tb c\nd ... : ? a a".split(" ")
    rows = [(chance.choice(["en", "de", None, "und"]), " ".join(chance.choices(stock, k=chance.randint(0, 80)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " .\n"), ("en", "on and on " * 9000), rows[0]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, size int").repartition(3)
    got = collocations.mine_phrases(docs, longest, at_least, absorbed, top)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, longest, at_least, absorbed, top)
    assert collocations.mine_phrases(docs.filter("false")).isEmpty()


def test_transducer_states_are_the_distinct_prefixes():
    paths = np.array([[0, 2, 1], [0, 1, 1], [0, 2, 1], [0, 2, -1], [1, -1, -1]], np.int32)
    states = {tuple(state): count for found, counts in collocations.transducer(paths) for state, count in zip(found.tolist(), counts, strict=True)}
    assert states == {(0,): 4, (1,): 1, (0, 1): 1, (0, 2): 3, (0, 1, 1): 1, (0, 2, 1): 2}


def text_of(spark, *pages: str | None) -> list[str]:
    rows = [(number, "u", page, "x") for number, page in enumerate(pages)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).orderBy("page_id").collect()
    assert all(row.n_chars == len(row.text) for row in got)
    return [row.text for row in got]


def test_labelled_blocks_are_learned():
    rows, labels = html_text.labelled_blocks()
    assert (html_text.is_main(html_text.grow(rows, labels), rows) == labels).mean() >= 0.95


def test_page_texts(spark):
    """Made-up pages: an article among everything that is not one, a page without an article element, and odd ones."""
    long = "word " * 40
    assert text_of(
        spark,
        f"""<html><head><title>Site</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
        <nav><a href=/>Home</a></nav><div class="cookie-notice"><p>{long}</p></div><script>var a = "</p><p>no";</script>
        <article><header><h2 id="ads">Title&nbsp;&amp; more</h2></header><p>One<b>two</b>
        three<!-- <p>no --><p>a &lt; b<br>c<p><a href="x>y">All linked</a></p><aside>{long}</aside>
        <form><p>{long}</p></form><div class="ad">Buy</div><p>End.</article>
        <section id="comments"><article><p>{long}</p></article></section><footer>{long}</footer></body></html>""",
        f"<ul><li><a>Home</a></li><li><a>News</a></li></ul><h1>Some title of the page</h1><p>{long}</p><p>{long}</p>",
        None, "", " \n ", "<nav>only</nav>", "<article><p>cut <b>off</b><p>in a tag <a href='",
    ) == [
        "Title & more\nOnetwo three\na < b c\nAll linked\nEnd.", f"Some title of the page\n{long.strip()}\n{long.strip()}",
        "", "", "", "", "cut off\nin a tag",
    ]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(empty).isEmpty()


@pytest.mark.parametrize("part", ["<a ", '<p title="', "<div>", "</div>", "<!--", "<script>", "<p =' ", "<p class=", "&#", "<li><p>"])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    html_text.blocks(part * 50_000 + "'x")
    assert time.perf_counter() - start < 5


def test_very_long_pages(spark):
    paragraphs = [f"paragraph {number} of a very long page" for number in range(60_000)]
    page = "<article>" + "".join(f"<p>{text}</p>" for text in paragraphs) + "</article>"
    assert text_of(spark, page, page) == ["\n".join(paragraphs)] * 2
