"""A stored word index of a table's texts, so that searches don't read the texts.

Three keyed tables make it up: the places of each token, sorted by token; the current version of each
document; and the short character runs of every token, for searches by a part or with typing errors.
Adding or deleting documents writes only their own entries.  A replaced document's old entries stay
behind until levels are merged, but have an old version and aren't found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import analyse
from lakeshore.operators.search import count_phrases, edit_allowance, phrase_tokens, query_tokens, rank_matches
from lakeshore.streaming.keyed_table import KeyedTable, keep_newest

PART = 3  # characters of the longest stored runs


def character_runs(token: Column) -> Column:
    """All distinct runs of one to three characters of a token."""
    def of_size(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(token)), lambda at: F.substring(token, at, F.lit(size)))
    return F.array_distinct(F.concat(*map(of_size, range(1, PART + 1))))


def runs_within(word: str) -> set[str]:
    """Runs that every token with ``word`` in it has."""
    return {word[at:at + PART] for at in range(max(1, len(word) - PART + 1))}


def runs_near(word: str) -> set[str]:
    """Runs of which every token near ``word`` has one: with n edits allowed, one of n + 1 pieces of the
    word is left as it is."""
    pieces = edit_allowance(word) + 1
    cuts = [k * len(word) // pieces for k in range(pieces + 1)]
    return {word[a:b][:PART] for a, b in zip(cuts, cuts[1:])}


class TextIndex:
    """The index under ``root`` of the text ``fields`` of documents with the key ``doc_id``."""

    def __init__(self, spark: SparkSession, root: str, doc_id: str, fields: Sequence[str]):
        self.spark, self.doc_id, self.fields = spark, doc_id, list(fields)
        place = ["token", "field", doc_id]
        self.places = KeyedTable(spark, f"{root}/places", place, keep_newest(place, ["version"]))
        self.documents = KeyedTable(spark, f"{root}/documents", [doc_id], keep_newest([doc_id], ["version"]))
        self.runs = KeyedTable(spark, f"{root}/runs", ["run", "token"], DataFrame.distinct)

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Add documents, or replace those with the same key.  Each call, or deletion, takes the next
        number; calling again with the same number changes nothing."""
        version = F.lit(batch_id).cast("long").alias("version")
        tokens = docs.select(self.doc_id, *[analyse(F.col(field).cast("string")).alias(field) for field in self.fields])
        long = tokens.select(self.doc_id, F.explode(F.array(*[
            F.struct(F.lit(field).alias("field"), F.col(field).alias("tokens")) for field in self.fields])).alias("f")).select(self.doc_id, "f.*")
        each = long.select(self.doc_id, "field", F.size("tokens").alias("field_tokens"), F.posexplode("tokens").alias("at", "token"))
        places = each.groupBy("token", "field", self.doc_id).agg(
            F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"), F.first("field_tokens").alias("field_tokens"))
        self.places.apply(places.withColumn("version", version), batch_id)
        added = self.places.read(batch_id + 1).where(F.col("version") == batch_id)
        self.runs.apply(added.select("token").distinct().select(F.explode(character_runs(F.col("token"))).alias("run"), "token"), batch_id)
        sizes = F.create_map(*[x for field in self.fields for x in (F.lit(field), F.size(field))])
        self.documents.apply(tokens.select(self.doc_id, version, F.lit(True).alias("exists"), sizes.alias("sizes")), batch_id)

    def delete(self, keys: DataFrame, batch_id: int) -> None:
        """Delete documents by key; unknown keys are no-ops."""
        none = F.lit(None).cast("map<string,int>")
        self.documents.apply(keys.select(self.doc_id, F.lit(batch_id).cast("long").alias("version"), F.lit(False).alias("exists"),
                                         none.alias("sizes")), batch_id)

    def entries(self, where: Column | None = None) -> DataFrame:
        """(token, field, doc_id, positions, field_tokens) of all current documents.  A condition on token or
        field is checked in the files, which are sorted by token."""
        found = self.places.read(where=None if where is None else lambda level: level.where(where))
        current = self.documents.read().where("exists").select(self.doc_id, "version")
        return found.join(current, [self.doc_id, "version"]).select("token", "field", self.doc_id, "positions", "field_tokens")

    def _of_tokens(self, field: str, tokens: DataFrame) -> DataFrame:
        wanted = [row[0] for row in tokens.select("token").distinct().collect()]  # of the search, not the table
        return self.entries((F.col("field") == field) & F.col("token").isin(wanted))

    def search_term(self, field: str, terms: Sequence[str]) -> DataFrame:
        """(term, doc) for each exact term, which isn't analysed."""
        return self.entries((F.col("field") == field) & F.col("token").isin(list(terms))).select(F.col("token").alias("term"), self.doc_id)

    def search_match(self, field: str, queries: Sequence[tuple[int, str]], k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
        """Top ``k`` documents per query by BM25."""
        q = query_tokens(self.spark, queries)
        found = self._of_tokens(field, q).select(self.doc_id, "token", F.size("positions").alias("tf"), F.col("field_tokens").alias("dl"))
        lengths = self.documents.read().where("exists").select(F.col("sizes")[field].alias("dl"))
        return rank_matches(found, q, lengths, self.doc_id, k, k1, b)

    def search_phrase(self, field: str, phrases: Sequence[str]) -> DataFrame:
        """(phrase, doc, occurrences) where the phrase's tokens are adjacent and in order."""
        tokens = phrase_tokens(self.spark, phrases)
        places = self._of_tokens(field, tokens).select(self.doc_id, F.explode("positions").alias("pos"), "token")
        return count_phrases(places, tokens, self.doc_id)

    def search_all_fields(self, keywords: Sequence[str]) -> DataFrame:
        """Documents with any keyword in any field, and the number of such fields; no keywords match all."""
        tokens = [row[0] for row in query_tokens(self.spark, [(0, " ".join(keywords))]).select("token").collect()]
        if not tokens:
            return self.documents.read().where("exists").select(self.doc_id, F.lit(0).alias("matched_fields"))
        found = self.entries(F.col("token").isin(tokens)).select(self.doc_id, "field").distinct()
        return found.groupBy(self.doc_id).agg(F.count(F.lit(1)).cast("int").alias("matched_fields"))

    def candidate_tokens(self, runs: dict[str, set[str]], all_runs: bool) -> DataFrame:
        """(word, token) for stored tokens with all, or any, of a word's runs."""
        rows = [(word, run, len(own) if all_runs else 1) for word, own in runs.items() for run in sorted(own)]
        wanted = self.spark.createDataFrame(rows, "word string, run string, least int")
        found = self.runs.read(where=lambda level: level.where(F.col("run").isin(sorted({row[1] for row in rows}))))
        return (found.join(F.broadcast(wanted), "run").groupBy("word", "token", "least").agg(F.count(F.lit(1)).alias("n"))
                .where("n >= least").select("word", "token"))

    def _documents_with(self, field: str, tokens: DataFrame) -> DataFrame:
        found = self.places.read(where=lambda level: level.where(F.col("field") == field).join(tokens.select("token").distinct(), "token", "left_semi"))
        current = self.documents.read().where("exists").select(self.doc_id, "version")
        return found.join(current, [self.doc_id, "version"]).join(tokens, "token").select("word", self.doc_id).distinct()

    def search_wildcard(self, field: str, words: Sequence[str]) -> DataFrame:
        """(word, doc) where a token has the lower-cased word in it."""
        tokens = self.candidate_tokens({word: runs_within(word) for word in map(str.lower, words)}, all_runs=True)
        return self._documents_with(field, tokens.where(F.instr("token", F.col("word")) > 0))

    def search_fuzzy(self, field: str, words: Sequence[str]) -> DataFrame:
        """(word, doc) where a token is within the word's edit allowance."""
        words = {word.lower(): edit_allowance(word.lower()) for word in words}
        tokens = self.candidate_tokens({word: runs_near(word) for word in words}, all_runs=False)
        allowed = self.spark.createDataFrame(list(words.items()), "word string, edits int")
        near = tokens.join(F.broadcast(allowed), "word").where(F.levenshtein("token", "word") <= F.col("edits"))
        return self._documents_with(field, near)
