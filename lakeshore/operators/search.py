"""Full-text search over a document table, as joins against postings.

Documents are analysed into lower-cased runs of Unicode letters and digits.  Queries are small
parameter tables; every search is a pass over the postings (document, position, token) or the
distinct vocabulary, joined by equality on the token, so the document table can be any size.
Relevance is BM25 (k1 = 1.2, b = 0.75).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import analyse
from lakeshore.operators.common import top_n_per_group


def postings(docs: DataFrame, doc_id: str, field: str) -> DataFrame:
    """(doc_id, pos, token) for every token of ``field``; positions count tokens from 0."""
    return docs.select(doc_id, F.posexplode(analyse(F.col(field))).alias("pos", "token"))


def _analysed_terms(spark, terms: Sequence[str]) -> list[str]:
    if not terms:
        return []
    rows = spark.createDataFrame([(t,) for t in terms], "t string").select(analyse(F.col("t")).alias("a")).collect()
    return [tok for r in rows for tok in r.a]


def search_term(docs: DataFrame, doc_id: str, field: str, terms: Sequence[str]) -> DataFrame:
    """(term, doc) for each exact term (not analysed) equal to a token of the document."""
    terms_df = docs.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    toks = postings(docs, doc_id, field).select(doc_id, "token").distinct()
    return F.broadcast(terms_df).join(toks, F.col("term") == F.col("token")).select("term", doc_id)


def query_tokens(spark: SparkSession, queries: Sequence[tuple[int, str]]) -> DataFrame:
    """(query_id, token) for the distinct tokens of each query."""
    return (spark.createDataFrame(list(queries), "query_id int, text string")
            .select("query_id", F.explode(F.array_distinct(analyse(F.col("text")))).alias("token")))


def rank_matches(found: DataFrame, queries: DataFrame, lengths: DataFrame, doc_id: str, k: int, k1: float, b: float) -> DataFrame:
    """Top ``k`` documents per query by BM25.

    ``found`` has (doc_id, token, tf, dl) for the tokens of the queries, ``lengths`` the number of tokens,
    ``dl``, of every document.  Ranking uses the score rounded to 6 decimals (then doc id) so ties are stable.
    """
    stats = lengths.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    df_t = found.groupBy("token").agg(F.count(F.lit(1)).alias("n_t"))
    scored = (found.join(df_t, "token").crossJoin(F.broadcast(stats))
              .withColumn("idf", F.log(1 + (F.col("n_docs") - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5)))
              .withColumn("part", F.col("idf") * F.col("tf") * (k1 + 1)
                          / (F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.col("avgdl")))))
    per_query = (scored.join(F.broadcast(queries), "token")
                 .groupBy("query_id", doc_id).agg(F.sum("part").alias("score")))
    ranked = top_n_per_group(per_query, ["query_id"],
                             [F.round("score", 6).desc(), F.col(doc_id)], k)
    return ranked.select("query_id", doc_id, "score", F.col("rank").cast("int"))


def search_match(docs: DataFrame, doc_id: str, field: str, queries: Sequence[tuple[int, str]],
                 k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Top ``k`` documents per query by BM25 over the query's distinct analysed tokens."""
    q = query_tokens(docs.sparkSession, queries)
    toks = docs.select(doc_id, analyse(F.col(field)).alias("toks")).withColumn("dl", F.size("toks"))
    tf = (toks.select(doc_id, "dl", F.explode("toks").alias("token"))
          .join(F.broadcast(q.select("token").distinct()), "token")
          .groupBy(doc_id, "token", "dl").agg(F.count(F.lit(1)).alias("tf")))
    return rank_matches(tf, q, toks, doc_id, k, k1, b)


def phrase_tokens(spark: SparkSession, phrases: Sequence[str]) -> DataFrame:
    """(phrase, i, token) for every token of each phrase."""
    return (spark.createDataFrame([(p,) for p in phrases], "phrase string")
            .select("phrase", F.posexplode(analyse(F.col("phrase"))).alias("i", "token")))


def count_phrases(places: DataFrame, tokens: DataFrame, doc_id: str) -> DataFrame:
    """(phrase, doc, occurrences) from the places (doc_id, pos, token) of the phrases' tokens.

    Each matching (posting, phrase token) pair votes for the start position ``pos - i``; a
    start with as many votes as the phrase has tokens is an occurrence.
    """
    lengths = tokens.groupBy("phrase").agg(F.count(F.lit(1)).alias("len"))
    votes = (places.join(F.broadcast(tokens), "token")
             .groupBy("phrase", doc_id, (F.col("pos") - F.col("i")).alias("start"))
             .agg(F.count(F.lit(1)).alias("votes")))
    return (votes.join(F.broadcast(lengths), "phrase").where(F.col("votes") == F.col("len"))
            .groupBy("phrase", doc_id).agg(F.count(F.lit(1)).alias("occurrences")))


def search_phrase(docs: DataFrame, doc_id: str, field: str, phrases: Sequence[str]) -> DataFrame:
    """(phrase, doc, occurrences): where the phrase's tokens appear adjacent, in order."""
    return count_phrases(postings(docs, doc_id, field), phrase_tokens(docs.sparkSession, phrases), doc_id)


def _vocabulary_matches(docs: DataFrame, doc_id: str, field: str, matched) -> DataFrame:
    """(word, doc) pairs where ``matched(token)`` lists the words a vocabulary token satisfies.

    The test runs once per distinct token, and the hits are joined back to the postings.
    """
    toks = postings(docs, doc_id, field).select(doc_id, "token").distinct()
    vocab = toks.select("token").distinct()
    hits = vocab.select("token", F.explode(matched(F.col("token"))).alias("word"))
    return toks.join(hits, "token").select("word", doc_id).distinct()


def search_wildcard(docs: DataFrame, doc_id: str, field: str, words: Sequence[str]) -> DataFrame:
    """(word, doc) where a token contains the lower-cased word (pattern ``*word*``)."""
    lowered = [w.lower() for w in words]
    arr = F.array(*[F.lit(w) for w in lowered]) if lowered else F.array().cast("array<string>")
    return _vocabulary_matches(docs, doc_id, field,
                               lambda tok: F.filter(arr, lambda w: F.instr(tok, w) > 0))


def edit_allowance(word: str) -> int:
    """Edits allowed for a fuzzy word: 0 up to 2 characters, 1 up to 5, else 2."""
    n = len(word)
    return 0 if n <= 2 else 1 if n <= 5 else 2


def search_fuzzy(docs: DataFrame, doc_id: str, field: str, words: Sequence[str]) -> DataFrame:
    """(word, doc) where a token is within the word's edit allowance (Levenshtein distance)."""
    lowered = [w.lower() for w in words]
    specs = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(edit_allowance(w)).alias("k"))
                      for w in lowered]) if lowered else F.array().cast("array<struct<w:string,k:int>>")

    def matched(tok):
        near = F.filter(specs, lambda s: (F.abs(F.length(tok) - F.length(s["w"])) <= s["k"])
                        & (F.levenshtein(tok, s["w"]) <= s["k"]))
        return F.transform(near, lambda s: s["w"])

    return _vocabulary_matches(docs, doc_id, field, matched)


def search_all_fields(docs: DataFrame, doc_id: str, fields: Sequence[str], keywords: Sequence[str]) -> DataFrame:
    """Documents holding any keyword token in any of ``fields``, with the number of fields that
    hold one; an empty keyword list matches every document (with 0 fields)."""
    spark = docs.sparkSession
    kw = _analysed_terms(spark, keywords)
    if not kw:
        return docs.select(doc_id, F.lit(0).alias("matched_fields"))
    long = docs.select(doc_id, *[F.col(f).cast("string") for f in fields]).unpivot(doc_id, list(fields), "field", "text")
    kw_arr = F.array(*[F.lit(t) for t in kw])
    hit = long.where(F.arrays_overlap(analyse(F.col("text")), kw_arr)).select(doc_id, "field").distinct()
    return hit.groupBy(doc_id).agg(F.count(F.lit(1)).cast("int").alias("matched_fields"))
