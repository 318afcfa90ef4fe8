"""Movie catalogue jobs: popularity charts, genre rankings, tags, title words and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import movies as ops
from lakeshore.operators import search
from lakeshore.session import work_path
from lakeshore.sinks.files import replace_version, write_clustered
from lakeshore.sources.tables import ratings, read_table
from lakeshore.sources.text_index import TextIndex

DESCRIPTION = "descri"
TEXT_FIELDS = ("name", "descri", "language", "genres", "actors", "directors")

_RATINGS = "WITH r AS (SELECT DISTINCT * FROM movie_feedback WHERE rating IS NOT NULL)\n"


def most_rated_movies(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-08") -> DataFrame:
    """The 100 movies with the most ratings, stamped with the run date."""
    return ops.most_rated(ratings(spark, tables_dir), as_of, 100)


MOST_RATED_MOVIES_SQL = _RATINGS + """
SELECT movie_id, count(*) AS ratings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank, '20260308' AS stamp
FROM r GROUP BY movie_id QUALIFY rank <= 100
"""


def recently_most_rated(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-08",
                        months: int = 6) -> DataFrame:
    """The 50 most rated movies since the start of the month six months before the run date."""
    return ops.recently_most_rated(ratings(spark, tables_dir), as_of, months, 50)


RECENTLY_MOST_RATED_SQL = _RATINGS + """
SELECT movie_id, count(*) AS ratings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank, '202603' AS stamp
FROM r WHERE ts >= epoch(TIMESTAMPTZ '2025-09-01 00:00:00+00') GROUP BY movie_id QUALIFY rank <= 50
"""


def top_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, the best movies by mean rating; ties on the rounded mean all kept."""
    return ops.top_rated_per_genre(read_table(spark, tables_dir, "movies"), ratings(spark, tables_dir), 10)


TOP_RATED_PER_GENRE_SQL = _RATINGS + """,
a AS (SELECT movie_id, (100 * CAST(sum(rating * 2) AS BIGINT) + count(*)) // (2 * count(*)) / 100.0 AS avg_rating
      FROM r GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, g.movie_id, avg_rating,
       CAST(rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS INTEGER) AS rank
FROM g JOIN a ON g.movie_id = a.movie_id WHERE genre <> '' QUALIFY rank <= 10
"""


def movie_data_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load movies, ratings and tags into clustered snapshot tables, check the written row
    counts, and return every movie with its distinct tags.

    The snapshots under ``out_dir`` (by default the work folder) are versioned tables: each
    load writes new versions, which replace the previous ones for readers."""
    root = out_dir or work_path(spark, "snapshots", "movies", fresh=False)
    feedback = read_table(spark, tables_dir, "movie_feedback")
    sources = {
        "movies": (read_table(spark, tables_dir, "movies"), "movie_id"),
        "ratings": (feedback.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "ts"),
                    "user_id"),
        "tags": (feedback.where(F.col("tag").isNotNull()).select("user_id", "movie_id", "tag", "ts"), "movie_id"),
    }
    loaded = {}
    for name, (df, key) in sources.items():
        expected = df.count()
        path = replace_version(spark, f"{root}/{name}",
                               lambda target, df=df, key=key: write_clustered(spark, df, target, key))
        back = spark.read.schema(df.schema).parquet(path)
        written = back.count()
        if written != expected:
            raise RuntimeError(f"snapshot {name}: {expected} source rows, read back {written}")
        loaded[name] = back
    return ops.attach_tags(loaded["movies"], loaded["tags"])


MOVIE_DATA_LOAD_SQL = r"""
WITH t AS (SELECT DISTINCT movie_id, regexp_replace(tag, '^\s+|\s+$', '', 'g') AS tag FROM movie_feedback
           WHERE tag IS NOT NULL),
g AS (SELECT movie_id, array_to_string(list_sort(list(tag)), '|') AS tags FROM t WHERE tag <> '' GROUP BY movie_id)
SELECT m.movie_id, m.name, m.genres, g.tags FROM movies m LEFT JOIN g ON m.movie_id = g.movie_id
"""


def genre_at_index(spark: SparkSession, tables_dir: str, index: int = 1) -> DataFrame:
    """Genre list size, sorted genres and the genre at a 0-based index (null if out of range)."""
    return ops.genre_helpers(read_table(spark, tables_dir, "movies"), index)


GENRE_AT_INDEX_SQL = """
WITH g AS (SELECT movie_id, list_filter(string_split(genres, '|'), lambda x: x <> '') AS g FROM movies)
SELECT movie_id, CAST(len(g) AS INTEGER) AS genre_count, list_sort(g) AS sorted_genres, g[2] AS genre_at FROM g
"""


def top_weighted_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three title words with the largest total rating count."""
    return ops.top_weighted_words(read_table(spark, tables_dir, "movies"), ratings(spark, tables_dir), 3)


TOP_WEIGHTED_WORDS_SQL = _RATINGS + """,
w AS (SELECT movie_id, count(*) AS w FROM r GROUP BY movie_id),
t AS (SELECT movie_id, unnest(string_split(name, ' ')) AS word FROM movies),
s AS (SELECT word, CAST(sum(coalesce(w.w, 0)) AS BIGINT) AS weight FROM t LEFT JOIN w ON t.movie_id = w.movie_id
      WHERE word <> '' GROUP BY word)
SELECT word, weight, CAST(row_number() OVER (ORDER BY weight DESC, word) AS INTEGER) AS rank FROM s QUALIFY rank <= 3
"""


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def movie_search_term(spark: SparkSession, tables_dir: str, terms=("harbor", "Harbor", "café")) -> DataFrame:
    """Movies whose description holds an exact (not analysed) term."""
    return search.search_term(_movies(spark, tables_dir), "movie_id", DESCRIPTION, list(terms))


def movie_search_match(spark: SparkSession, tables_dir: str,
                       queries=((1, "quiet river lantern"), (2, "Refund coupon"), (3, "café naïve"))) -> DataFrame:
    """Top ten movies per query by BM25 relevance of the description."""
    return search.search_match(_movies(spark, tables_dir), "movie_id", DESCRIPTION, list(queries), 10)


def movie_search_phrase(spark: SparkSession, tables_dir: str,
                        phrases=("river lantern", "refund coupon shipping")) -> DataFrame:
    """Movies whose description contains a phrase, with the number of occurrences."""
    return search.search_phrase(_movies(spark, tables_dir), "movie_id", DESCRIPTION, list(phrases))


def movie_search_wildcard(spark: SparkSession, tables_dir: str, words=("arb", "AFÉ")) -> DataFrame:
    """Movies with a description token containing a word (pattern *word*)."""
    return search.search_wildcard(_movies(spark, tables_dir), "movie_id", DESCRIPTION, list(words))


def movie_search_fuzzy(spark: SparkSession, tables_dir: str,
                       words=("rivr", "coupn", "lanternn", "ox")) -> DataFrame:
    """Movies with a description token within a small edit distance of a word."""
    return search.search_fuzzy(_movies(spark, tables_dir), "movie_id", DESCRIPTION, list(words))


def movie_search_all_fields(spark: SparkSession, tables_dir: str, keywords=("Velvet", "drama")) -> DataFrame:
    """Movies holding any keyword in any text field, with the number of such fields."""
    return search.search_all_fields(_movies(spark, tables_dir), "movie_id", TEXT_FIELDS, list(keywords))


def movie_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored word index of all movie texts: the places of every token by field and movie."""
    index = TextIndex(spark, work_path(spark, "indexes", "movies"), "movie_id", TEXT_FIELDS)
    index.add(_movies(spark, tables_dir), 0)
    return index.entries()


MOVIE_SEARCH_INDEX_SQL = r"""
WITH t AS (UNPIVOT (SELECT movie_id, name, descri, language, genres, actors, directors FROM movies)
           ON name, descri, language, genres, actors, directors INTO NAME field VALUE text),
a AS (SELECT field, movie_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS tokens FROM t),
p AS (SELECT field, movie_id, len(tokens) AS field_tokens, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM a)
SELECT token, field, movie_id, list_sort(list(CAST(position AS INTEGER))) AS positions, CAST(field_tokens AS INTEGER) AS field_tokens
FROM p GROUP BY ALL
"""
