"""Movie catalogue, search and micro-blog jobs, against SQL or a plain-Python search."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex

from table_checks import assert_matches_sql, assert_same_rows, tables
from lakeshore.plans import movies, social

SQL_CASES = [
    (movies.most_rated_movies, movies.MOST_RATED_MOVIES_SQL),
    (movies.recently_most_rated, movies.RECENTLY_MOST_RATED_SQL),
    (movies.top_rated_per_genre, movies.TOP_RATED_PER_GENRE_SQL),
    (movies.movie_data_load, movies.MOVIE_DATA_LOAD_SQL),
    (movies.genre_at_index, movies.GENRE_AT_INDEX_SQL),
    (movies.top_weighted_words, movies.TOP_WEIGHTED_WORDS_SQL),
    (social.current_follows, social.CURRENT_FOLLOWS_SQL),
    (social.home_feeds, social.HOME_FEEDS_SQL),
    (social.user_timelines, social.USER_TIMELINES_SQL),
    (social.common_friends, social.COMMON_FRIENDS_SQL),
    (social.post_word_count, social.POST_WORD_COUNT_SQL),
    (social.long_post_tokens, social.LONG_POST_TOKENS_SQL),
    (social.timestamped_publish, social.TIMESTAMPED_PUBLISH_SQL),
]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, tables_name):
    assert_matches_sql(job(spark, tables(tables_name)), tables(tables_name), sql)


def _docs(tables_name):
    m = pd.read_parquet(os.path.join(tables(tables_name), "movies.parquet"))
    return {r.movie_id: regex.findall(r"[\p{L}\p{N}]+", r.descri.lower()) for r in m.itertuples()}


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_search_against_python(spark, tables_name):
    docs = _docs(tables_name)
    # term
    want = [(t, d) for t in ("harbor", "Harbor", "café") for d, toks in docs.items() if t in toks]
    assert_same_rows(movies.movie_search_term(spark, tables(tables_name)),
                     pd.DataFrame(want, columns=["term", "movie_id"]))
    # phrase
    rows = []
    for p in ("river lantern", "refund coupon shipping"):
        pt = regex.findall(r"[\p{L}\p{N}]+", p.lower())
        for d, toks in docs.items():
            n = sum(1 for i in range(len(toks) - len(pt) + 1) if toks[i:i + len(pt)] == pt)
            if n:
                rows.append((p, d, n))
    assert_same_rows(movies.movie_search_phrase(spark, tables(tables_name)),
                     pd.DataFrame(rows, columns=["phrase", "movie_id", "occurrences"]))
    # wildcard
    rows = [(w.lower(), d) for w in ("arb", "AFÉ") for d, toks in docs.items() if any(w.lower() in t for t in toks)]
    assert_same_rows(movies.movie_search_wildcard(spark, tables(tables_name)),
                     pd.DataFrame(rows, columns=["word", "movie_id"]))
    # fuzzy
    rows = []
    for w in ("rivr", "coupn", "lanternn", "ox"):
        k = 0 if len(w) <= 2 else 1 if len(w) <= 5 else 2
        rows += [(w, d) for d, toks in docs.items() if any(_lev(t, w) <= k for t in set(toks))]
    assert_same_rows(movies.movie_search_fuzzy(spark, tables(tables_name)),
                     pd.DataFrame(rows, columns=["word", "movie_id"]))
    # BM25
    n_docs = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n_docs
    dfreq = Counter(t for toks in docs.values() for t in set(toks))
    rows = []
    for qid, text in ((1, "quiet river lantern"), (2, "Refund coupon"), (3, "café naïve")):
        qt = set(regex.findall(r"[\p{L}\p{N}]+", text.lower()))
        scores = defaultdict(float)
        for d, toks in docs.items():
            tf = Counter(toks)
            for t in qt:
                if tf[t]:
                    idf = math.log(1 + (n_docs - dfreq[t] + 0.5) / (dfreq[t] + 0.5))
                    scores[d] += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        best = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:10]
        rows += [(qid, d, s, i + 1) for i, (d, s) in enumerate(best)]
    assert_same_rows(movies.movie_search_match(spark, tables(tables_name)),
                     pd.DataFrame(rows, columns=["query_id", "movie_id", "score", "rank"]))


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_all_fields_against_python(spark, tables_name):
    m = pd.read_parquet(os.path.join(tables(tables_name), "movies.parquet"))
    rows = []
    for r in m.itertuples():
        hits = sum(1 for f in movies.TEXT_FIELDS
                   if {"velvet", "drama"} & set(regex.findall(r"[\p{L}\p{N}]+", str(getattr(r, f)).lower())))
        if hits:
            rows.append((r.movie_id, hits))
    assert_same_rows(movies.movie_search_all_fields(spark, tables(tables_name)),
                     pd.DataFrame(rows, columns=["movie_id", "matched_fields"]))
    every = movies.movie_search_all_fields(spark, tables(tables_name), keywords=())
    assert every.count() == len(m)


def test_common_friends_salting_matches_plain_join(spark):
    """Salting a hot friend gives the same pairs as the unsalted join."""
    from lakeshore.operators.social import common_friends
    edges = spark.createDataFrame([(f"p{i}", "hot") for i in range(40)] + [("p1", "x"), ("p2", "x"), ("p3", "y")],
                                  "person string, friend string")
    def rows(df):
        return {(r.person_a, r.person_b, tuple(r.common), r.common_count) for r in df.collect()}

    plain = rows(common_friends(edges, salt_threshold=10_000))
    salted = rows(common_friends(edges, salt_threshold=3, max_salts=7))
    assert plain == salted and len(plain) == 40 * 39 // 2


def test_common_friends_are_found_without_shuffling_pairs(spark, monkeypatch, capsys):
    """Pairs leave the task that finds them at once, some rows at a time, and equal brute force."""
    from lakeshore.operators import social as ops
    monkeypatch.setattr(ops, "PAIR_ROWS", 50, raising=False)
    names = [f"p{i}" for i in range(40)] + ["é", "￮", "😀"]
    lists = {a: {f for k, f in enumerate(names) if (k * 7 + i * i) % 5 == 0 or k == 3} for i, a in enumerate(names)}
    edges = spark.createDataFrame([(a, f) for a, own in lists.items() for f in own], "person string, friend string")
    found = ops.common_friends(edges, salt_threshold=10)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("MapInArrow") < plan.index("Exchange")
    want = {(a, b, tuple(sorted(lists[a] & lists[b]))) for a in names for b in names if a < b and lists[a] & lists[b]}
    got = [(r.person_a, r.person_b, tuple(r.common)) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
