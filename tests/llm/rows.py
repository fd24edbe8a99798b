"""Small invented documents, made up for these tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string, bits long, score double"

ENGLISH = "the river was cold and the old bridge over it had stones that nobody could move without a horse".split()
GERMAN = "der fluss war kalt und die alte brücke darüber hatte steine die niemand ohne ein pferd bewegen konnte".split()


def documents(spark, count: int = 60):
    """Prose in two languages with copies, near copies, nulls, empty texts and a repeated row.

    The last columns carry names that the operators use themselves.
    """
    chance = random.Random(4)
    rows = []
    for number in range(count):
        lang, stock = ("en", ENGLISH) if number % 2 else ("de", GERMAN)
        text = " ".join(chance.choices(stock, k=chance.randint(12, 90)))
        rows.append([number, text, lang, f"s{number % 3}", len(text)])
    rows[7][1] = rows[3][1]
    rows[9][1] = rows[5][1] + " again"
    rows[11][1], rows[12][1], rows[13][1] = None, "", " \n\t "
    rows[14][3], rows[15][2], rows[16][3] = None, None, None
    rows.append(list(rows[20]))
    rows.append([count, "ümlaut " * 3000, "de", "s1", 21000])
    return spark.createDataFrame([(*row, 1, "x", 2, 0.5) for row in rows], SCHEMA).repartition(3)


def texts_of(docs) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"] or "") for row in docs.collect()]
