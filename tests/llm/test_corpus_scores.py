"""Classifiers and text statistics, on documents made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeshore.llm import boosting, quality, toxicity, url_filter

SYLLABLES = "ka lo mi ren tu vas pel dor nim sa".split()


def prose(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(words))


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_of_a_large_batch_take_little_memory(spark):
    rnd = random.Random(4)
    batch = pa.array([prose(rnd, 300) for _ in range(2000)])
    count = quality.judge(None).func
    tracemalloc.start()
    assert len(count(batch)) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 2_500_000 and peak < 40_000_000


def test_quality_counts_and_held_out_verdicts(spark):
    rnd = random.Random(2)
    rows = []
    for number in range(600):
        good, text = number % 3 > 0, prose(rnd, rnd.randint(25, 80))
        rows.append((number, text if good else text.replace(" ", "$$ "), int(good)))
    odd = [None, "", " \n\n", "a\nb\na\n\na", "é ü\r\né ü\r\n", "x y " * 40, "\n".join(["same line here"] * 9)]
    table = spark.createDataFrame([*rows, *[(1000 + k, text, None) for k, text in enumerate(odd)]], "doc_id long, text string, quality int")
    docs, labels = table.withColumn("kept", F.lit("clash")).drop("quality"), table.select("doc_id", "quality")
    judged = quality.judge_quality(docs, labels.where("doc_id < 400")).select("doc_id", "text", "quality.*").collect()
    for row in judged:
        assert counted(row.text) == tuple(row[c] for c in quality.COUNTS)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
    assert np.mean([row.kept == (row.doc_id % 3 > 0) for row in judged if 400 <= row.doc_id < 600]) > 0.97
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.judge_quality(docs, labels.where("false")).where("quality.kept").count() > 500


def test_trees_respect_directions():
    rnd = np.random.default_rng(3)
    rows = rnd.random((2000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 0]) + 0.3 * rnd.random(2000) > 0.7).astype(float)
    model = boosting.fit_trees(rows, labels, [1, 0])
    line = np.linspace(0, 1, 200)
    for other in (0.1, 0.9):
        assert (np.diff(model.score(np.stack((line, np.full(200, other)), axis=1))) >= -1e-12).all()
    assert ((model.score(rows) > 0.5) == (labels > 0.5)).mean() > 0.85


def test_toxic_texts_are_found_among_unlabelled_ones(spark):
    rnd = random.Random(4)
    rows = []
    for number in range(900):
        words = prose(rnd, rnd.randint(10, 60)).split()
        for _ in range(3 if number % 8 == 0 else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["Awfulword,", "nastyword", "badword!"]))
        rows.append((number, " ".join(words), int(number % 8 == 0)))
    rows += [(2000, None, None), (2001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.where("doc_id < 600"))
    found = table.withColumn("score", toxicity.toxic_score(model)("text")).where("doc_id >= 600").collect()
    assert all((row.score >= 0.7) == (row.toxic == 1) for row in found)
    nothing = toxicity.train_toxicity(table, table.where("false"))
    assert table.where(toxicity.toxic_score(nothing)("text") > 0.5).count() == 0


def test_url_rules_and_model(spark):
    urls = {"https://WWW.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/#top": ("notexample.com", "/en/", "com/", "allow"),
            "x://b.net/fr/x://y": ("b.net", "/fr/x://y", "net/fr/", "block"),
            "http://com": ("com", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "https://best-casino-bets.org/poker": ("best-casino-bets.org", "/poker", None, "block"),
            "https://city-library.org/books/3": ("city-library.org", "/books/3", None, "allow")}
    pages = spark.createDataFrame([(url, "clash") for url in urls], "url string, host string")
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    found = url_filter.filter_urls(pages, model, ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"])
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in found.collect()} == urls
