"""The stored word index: its entries, changes to it, and searches against those that read all texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql, assert_same_rows, tables

from lakeshore.operators import search
from lakeshore.plans import movies
from lakeshore.sources.tables import read_table
from lakeshore.sources.text_index import TextIndex, runs_near


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entries_match_sql(spark, folder):
    assert_matches_sql(movies.movie_search_index(spark, tables(folder)), tables(folder), movies.MOVIE_SEARCH_INDEX_SQL)


def test_changed_index_finds_what_reading_all_texts_finds(spark, scratch_dir):
    docs = read_table(spark, tables("sf0.001"), "movies").where("movie_id <= 1200").cache()
    fields, key, text = movies.TEXT_FIELDS, "movie_id", "descri"
    index = TextIndex(spark, scratch_dir, key, fields)
    # A third gets other texts first, a few are added later, and some are deleted.
    old = docs.where("movie_id < 1000").withColumn(text, F.when(F.col(key) % 3 == 0, F.lit("harbor café river lantern")).otherwise(F.col(text)))
    index.add(old, 0)
    index.add(docs.where("movie_id % 3 = 0 OR movie_id >= 1000"), 1)
    for _ in range(2):
        index.delete(docs.where("movie_id % 50 = 7"), 2)
    left = docs.where("movie_id % 50 <> 7").cache()
    fresh = TextIndex(spark, f"{scratch_dir}/fresh", key, fields)
    fresh.add(left, 0)
    assert_same_rows(index.entries(), fresh.entries().toPandas())
    queries = [(1, "quiet river lantern"), (2, "Refund coupon"), (3, "café naïve")]
    words = ["rivr", "coupn", "lanternn", "ox", "a", "harbor", "xyzzy"]
    for found, want in (
            (index.search_term(text, ["harbor", "Harbor", "café"]), search.search_term(left, key, text, ["harbor", "Harbor", "café"])),
            (index.search_match(text, queries), search.search_match(left, key, text, queries)),
            (index.search_phrase(text, ["river lantern", "a"]), search.search_phrase(left, key, text, ["river lantern", "a"])),
            (index.search_all_fields(["Velvet", "drama"]), search.search_all_fields(left, key, fields, ["Velvet", "drama"])),
            (index.search_all_fields([]), search.search_all_fields(left, key, fields, [])),
            (index.search_wildcard(text, ["arb", "AFÉ", "e", "lanter"]), search.search_wildcard(left, key, text, ["arb", "AFÉ", "e", "lanter"])),
            (index.search_fuzzy(text, words), search.search_fuzzy(left, key, text, words))):
        assert_same_rows(found, want.select(*found.columns).toPandas())
    # Only candidates are compared with a word, and only their part of the index is asked for.
    tokens = index.entries().select("token").distinct().count()
    assert index.candidate_tokens({"lanternn": runs_near("lanternn")}, all_runs=False).count() < tokens / 5
    plan = index.search_term(text, ["harbor"])._jdf.queryExecution().toString()
    assert "EqualTo(token,harbor)" in plan
