"""How the words of each source differ from its language and from the other sources.

Terms are counted per (lang, source) group.  A group's smoothed share of a term, in billionths, is
compared with another distribution's by ``(p - q)**2 / (p + q)``, all in exact integers.  Terms that
are equally common in a group and in its language get the same value, so terms are ranked as cells
of equal counts: one value per cell, a running number of terms over the cells, and only the cells
that reach the report are turned back into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.arrays import lower_ascii, owners, text_slices, word_bounds
from lakeshore.llm.storage import stored
from lakeshore.operators.common import top_n_per_group

SCALE = 1_000_000_000
# Text bytes that are counted at once before the counts go to Spark; a longer text is counted whole.
COUNT_BYTES = 8 << 20
GROUP = ["lang", "source"]
COUNTS = "lang string, source string, term string, count long, docs long"

SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') lang, coalesce(source, '') source,
                  regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') terms
           FROM documents),
found AS (SELECT doc_id, lang, source, unnest(terms) term FROM d),
vocabulary AS (SELECT lang, term, count(*) total FROM found GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
langs AS (SELECT lang, count(*) v, sum(total)::HUGEINT n FROM vocabulary GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM d),
counts AS (SELECT lang, source, term, count(*) c FROM found SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL),
sizes AS (SELECT s.lang, s.source, coalesce(sum(c), 0)::HUGEINT n FROM sources s LEFT JOIN counts USING (lang, source) GROUP BY ALL),
p AS (SELECT s.lang, s.source, w.term, coalesce(c, 0) c,
             1 + (1000000000::HUGEINT * (coalesce(c, 0) + 2)) // (s.n + 2 * l.v) p,
             1 + (1000000000::HUGEINT * (w.total + 2)) // (l.n + 2 * l.v) q
      FROM sizes s JOIN langs l USING (lang) JOIN vocabulary w USING (lang) LEFT JOIN counts USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, b.source item, coalesce(v.value, 0) AS value
          FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN (SELECT x.lang, x.source, y.source other, sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)) AS value
                     FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) v
          ON v.lang = a.lang AND v.source = a.source AND v.other = b.source),
parts AS (SELECT lang, source, 'pair' part, item, value FROM pairs
          UNION ALL SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM p WHERE c > 0 AND p > q),
ranked AS (SELECT lang, source, part, item, value::BIGINT AS value,
                  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM parts)
SELECT lang, source, part, item, value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _is_letter(data: np.ndarray) -> np.ndarray:
    """True at ASCII letters and at all bytes of other characters."""
    return (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of texts: how often each group has each term, and in how many of its documents."""
    names = [column.split()[0] for column in COUNTS.split(", ")]
    for batch in batches:
        text, lang, source = (batch.column(batch.schema.get_field_index(c)) for c in ("text", *GROUP))
        for row, data, offsets in text_slices(text, COUNT_BYTES):
            letters = _is_letter(data)
            starts, ends, first = word_bounds(data, offsets, letters)
            if not len(starts):
                continue
            # The letters alone, word after word, are the values of one Arrow array.
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
                                                     pa.py_buffer(lower_ascii(data[letters]))).dictionary_encode()
            n, n_docs = len(words.dictionary), len(offsets) - 1
            langs, sources = (pc.fill_null(c.slice(row, n_docs), "").dictionary_encode() for c in (lang, source))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            # Once per document and term, then once per group and term.
            term, count = np.unique(owners(first) * n + words.indices.to_numpy(), return_counts=True)
            key, place = np.unique(group[term // n] * n + term % n, return_inverse=True)
            group, term = key // n, key % n
            yield pa.record_batch([
                langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                words.dictionary.take(pa.array(term)).cast(pa.string()),
                pa.array(np.bincount(place, count).astype(np.int64)), pa.array(np.bincount(place))], names)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, two occurrences added to each term; exact at any size."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(19,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """What a term with the shares ``p`` and ``q`` adds to the divergence."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _count_rows(docs: DataFrame) -> DataFrame:
    texts = docs.select("text", *[F.col(c).cast("string").alias(c) for c in GROUP])
    return texts.mapInArrow(_count_terms, COUNTS).groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _top_terms(terms: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each group that are more common in it than in its language."""
    cell = [*GROUP, "count", "lang_count"]
    cells = (terms.groupBy(*cell).agg(F.first("p").alias("p"), F.first("q").alias("q"), F.count(F.lit(1)).alias("terms"))
             .where("p > q").withColumn("value", distance(F.col("p"), F.col("q"))))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
    # Each value stands for a term at least, so no more than ``top`` values can be in the report.
    above = Window.partitionBy(*GROUP).orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    leading = (top_n_per_group(values, GROUP, [F.col("value").desc()], top)
               .withColumn("above", F.coalesce(F.sum("terms").over(above), F.lit(0))).where(F.col("above") < top))
    chosen = cells.join(leading.select(*GROUP, "value"), [*GROUP, "value"]).select(*cell, "value")
    return top_n_per_group(terms.join(chosen, cell), GROUP, [F.col("value").desc(), F.col("term")], top).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language, from both sides.

    All terms start at the distance of a term that neither source has.  Cells of equal counts
    correct that for terms of one source; terms of both are corrected one by one.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = groups.join(other, "lang").where("source <> item")
    none, other_none, p = F.col("none"), F.col("other_none"), F.col("p")
    neither = distance(none, other_none)
    base = pairs.select(*GROUP, "item", F.coalesce(F.col("kept_terms") * neither, F.lit(0)).alias("value"))
    cells = terms.groupBy(*GROUP, "p").agg(F.count(F.lit(1)).alias("terms"))
    one = (cells.join(pairs, GROUP).groupBy(*GROUP, "item")
           .agg(F.sum(F.col("terms") * (distance(p, other_none) - neither)).alias("value")))
    own = terms.select(*GROUP, "term", "p", "none")
    partner = own.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    other_p = F.col("other_p")
    both = (own.join(partner, ["lang", "term"]).where("source < item").groupBy(*GROUP, "item")
            .agg(F.sum(distance(p, other_p) - distance(p, other_none) - distance(none, other_p) + neither).alias("value")))

    def turned(found: DataFrame) -> DataFrame:
        return found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = base.union(one).union(turned(one)).union(both).union(turned(both))
    summed = parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item"))
    return summed.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank for every (lang, source) of ``docs``.

    ``docs`` has text, lang and source; null counts as empty, other columns don't matter.  Terms
    are runs of letters and of characters beyond ASCII, with A to Z in lower case; a language keeps
    those in at least ``min_docs`` of its documents.  Part 'pair' ranks the other sources of the
    language by their divergence, 0 where no term is kept.  Part 'term' has the ``top`` terms that are
    more common in the source than in its language.  Ties go by the item's UTF-8 bytes.  An empty
    table gives no rows.
    """
    counts = stored(_count_rows(docs), "term-counts")
    vocabulary = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= min_docs).drop("docs"))
    kept = stored(counts.drop("docs").join(vocabulary, ["lang", "term"]), "kept-terms")
    # Each term counts once for its language, whatever number of sources has it.
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count")).groupBy("lang")
             .agg(F.sum("lang_count").alias("lang_total"), F.count(F.lit(1)).alias("kept_terms")))
    sizes = kept.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    groups = (docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP]).distinct()
              .join(sizes, GROUP, "left").join(langs, "lang", "left")
              .select(*GROUP, F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "kept_terms"))
    groups = stored(groups.withColumn("none", share(F.lit(0), F.col("total"), F.col("kept_terms"))), "term-groups")
    terms = kept.join(groups, GROUP).select(
        *GROUP, "term", "count", "lang_count", "none", share(F.col("count"), F.col("total"), F.col("kept_terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("kept_terms")).alias("q"))
    return _source_pairs(terms, groups).unionByName(_top_terms(terms, top))
