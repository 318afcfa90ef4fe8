"""Movie catalogue statistics: popularity, per-genre ratings, tags and title words."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.text import strip_ws
from lakeshore.operators.common import top_n, top_n_per_group


def genre_list(genres: Column) -> Column:
    """The '|' list of genres as an array, empty pieces dropped, text kept exactly."""
    return F.filter(F.split(genres, r"\|", -1), lambda g: g != "")


def most_rated(ratings: DataFrame, as_of: str, n: int = 100, stamp_format: str = "yyyyMMdd") -> DataFrame:
    """The ``n`` movies with the most ratings (ties by movie id), stamped with ``as_of``."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    ranked = top_n(counts, [F.col("ratings").desc(), F.col("movie_id")], n)
    return ranked.select("movie_id", "ratings", F.col("rank").cast("int"),
                         F.date_format(F.lit(as_of).cast("date"), stamp_format).alias("stamp"))


def months_back_start(as_of: str, months: int) -> int:
    """Epoch seconds of the first day (00:00 UTC) of the month ``months`` before ``as_of``'s."""
    d = dt.date.fromisoformat(as_of)
    total = d.year * 12 + (d.month - 1) - months
    start = dt.datetime(total // 12, total % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return int(start.timestamp())


def recently_most_rated(ratings: DataFrame, as_of: str, months: int = 6, n: int = 50) -> DataFrame:
    """The ``n`` most rated movies since the start of the month ``months`` before ``as_of``.

    The bound is a constant on the raw epoch column, so it is pushed into the Parquet scan.
    """
    recent = ratings.where(F.col("ts") >= F.lit(months_back_start(as_of, months)))
    return most_rated(recent, as_of, n, "yyyyMM")


def top_rated_per_genre(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Per genre, movies ranked by mean rating rounded half up to 2 places (equal means share a
    rank, gaps follow); ranks up to ``n`` are kept.

    Ratings are multiples of 0.5, so the mean is rounded exactly in integer arithmetic:
    hundredths = floor((100 * twice_sum + count) / (2 * count)).
    """
    per_movie = (ratings.groupBy("movie_id")
                 .agg(F.sum((F.col("rating") * 2).cast("long")).alias("s2"), F.count(F.lit(1)).alias("c")))
    hundredths = F.floor((F.col("s2") * 100 + F.col("c")) / (F.col("c") * 2))
    avg = per_movie.select("movie_id", (hundredths / 100.0).alias("avg_rating"))
    genres = movies.select("movie_id", F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("genre"))
    ranked = top_n_per_group(genres.join(avg, "movie_id"), ["genre"], [F.col("avg_rating").desc()], n,
                             dense=True)
    return ranked.select("genre", "movie_id", "avg_rating", F.col("rank").cast("int"))


def attach_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Every movie with its distinct trimmed tags sorted and joined with '|' (null if none)."""
    clean = (tags.select("movie_id", strip_ws(F.col("tag")).alias("tag"))
             .where(F.col("tag") != "").distinct())
    per_movie = clean.groupBy("movie_id").agg(
        F.array_join(F.array_sort(F.collect_list("tag")), "|").alias("tags"))
    return movies.select("movie_id", "name", "genres").join(per_movie, "movie_id", "left")


def genre_helpers(movies: DataFrame, index: int = 1) -> DataFrame:
    """Array helpers on the genre list: size, sorted copy and element ``index`` (null when out
    of range)."""
    g = genre_list(F.col("genres"))
    return movies.select("movie_id", F.size(g).alias("genre_count"), F.array_sort(g).alias("sorted_genres"),
                         (F.get(g, index) if index >= 0 else F.lit(None).cast("string")).alias("genre_at"))


def top_weighted_words(movies: DataFrame, ratings: DataFrame, n: int = 3) -> DataFrame:
    """Title words with the largest total weight, a movie's weight being its rating count."""
    weights = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("w"))
    words = (movies.select("movie_id", F.explode(F.split(F.col("name"), " ", -1)).alias("word"))
             .where(F.col("word") != ""))
    totals = (words.join(weights, "movie_id", "left")
              .groupBy("word").agg(F.sum(F.coalesce("w", F.lit(0))).cast("long").alias("weight")))
    ranked = top_n(totals, [F.col("weight").desc(), F.col("word")], n)
    return ranked.select("word", "weight", F.col("rank").cast("int"))
