"""General relational building blocks: joins with strategy hints, lookups, grouped and global
aggregates, distinct rows, ordered limits, element-wise array sums, SQL over named frames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.common import top_n_per_group

JOIN_HINTS = ("broadcast", "shuffle_hash", "merge", "shuffle_replicate_nl")


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str], strategy: str | None = None,
               hint_side: str = "right") -> DataFrame:
    """Equi-join; ``strategy`` (broadcast, shuffle_hash or merge) hints the planner for one side,
    otherwise the planner chooses from table sizes."""
    if strategy:
        if strategy not in JOIN_HINTS:
            raise ValueError(f"unknown join strategy {strategy!r}")
        if hint_side == "right":
            right = right.hint(strategy)
        else:
            left = left.hint(strategy)
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str | Sequence[str], fill: Mapping[str, object] | None = None
              ) -> DataFrame:
    """Left outer join; right-side columns missing for a row take the values in ``fill``."""
    out = left.join(right, on, "left")
    for col, value in (fill or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def join_right(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, on, "right")


def join_anti(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right``."""
    return left.join(right, on, "left_anti")


def join_cross(left: DataFrame, right: DataFrame, max_right_rows: int = 100_000) -> DataFrame:
    """Cartesian product with a small right side; the right side's row count is checked first,
    since a product with a growing table grows quadratically."""
    n = right.count()
    if n > max_right_rows:
        raise ValueError(f"cross join right side has {n} rows, over the bound {max_right_rows}")
    return left.crossJoin(F.broadcast(right))


def lookup(facts: DataFrame, dim: DataFrame, on: str | Sequence[str], fill: Mapping[str, object] | None = None
           ) -> DataFrame:
    """Map-side lookup of a dimension: a left join that keeps every fact row.

    The dimension is broadcast when its size is under the planner's threshold; a larger one is
    shuffle-joined, so the lookup keeps working when the dimension grows.
    """
    return join_left(facts, dim, on, fill)


def aggregate_grouped(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def aggregate_global(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Whole-table aggregates; partial results combine the same however the input is split."""
    return df.agg(*aggs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by an explicit order (a take-ordered plan, ``n`` rows per task)."""
    return df.orderBy(*order).limit(n)


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 2) -> DataFrame:
    return top_n_per_group(df, keys, order, n)


def sum_arrays(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Element-wise sum of integer arrays per key (shorter arrays count as zero-padded)."""
    exploded = df.select(*keys, F.posexplode(col).alias("pos", "v"))
    per_pos = exploded.groupBy(*keys, "pos").agg(F.sum("v").alias("v"))
    return (per_pos.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("_s"))
            .select(*keys, F.transform("_s", lambda s: s["v"]).alias(col)))


def write_with_counts(df: DataFrame, path: str, counts_path: str, fmt: str = "parquet", **metrics: Column) -> DataFrame:
    """Write ``df`` and store metrics of what was written (default: the row count) as a one-row
    table; the metrics are computed from the written files, so they describe exactly the output.
    Returns the metrics row as a DataFrame."""
    df.write.format(fmt).save(path)
    written = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    aggs = [c.alias(k) for k, c in (metrics or {"rows": F.count(F.lit(1))}).items()]
    counts = written.agg(*aggs)
    counts.coalesce(1).write.json(counts_path)
    return df.sparkSession.read.json(counts_path)


def sql_over_frames(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def derive_text_columns(df: DataFrame, first: str, second: str, part: str, whole: str, sep: str = "_") -> DataFrame:
    """Composite key, trimmed concatenation and a rounded share shown as a percentage."""
    return df.select("*", F.concat_ws(sep, F.trim(F.col(first)), F.trim(F.col(second))).alias("composite_key"),
                     F.concat(F.round(F.try_divide(F.col(part) * 100.0, F.col(whole)), 1).cast("string"),
                              F.lit("%")).alias("share"))


def derive_time_columns(df: DataFrame, ts: str, birthday: str | None = None) -> DataFrame:
    """Hour, day and month keys of a timestamp, the month start six months back, and an age in
    whole years from a 'yyyy-MM-dd' birthday (null when it does not parse)."""
    t = F.col(ts)
    cols = [F.date_format(t, "yyyy-MM-dd HH").alias("hour_key"), F.date_format(t, "yyyy-MM-dd").alias("day_key"),
            F.date_format(t, "yyyyMM").alias("month_key"),
            F.add_months(F.trunc(t, "month"), -6).alias("six_months_back")]
    if birthday:
        cols.append((F.year(t) - F.year(F.try_to_date(F.col(birthday), "yyyy-MM-dd"))).alias("age"))
    return df.select("*", *cols)
