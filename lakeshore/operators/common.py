"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int,
                    rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Keep the first ``n`` rows of every group by ``order``, numbered 1..n in ``rank_col``.

    With ``dense=False`` the numbering is ``row_number`` (ties broken by the full ``order``);
    with ``dense=True`` it is ``rank`` (equal values share a rank, gaps follow).  Spark plans
    the filter as a window group limit, so each task trims its groups before the shuffle.
    """
    spec = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order])
    fn = F.rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(spec)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` by ``order``, numbered 1..n.

    Uses a take-ordered plan (each task keeps its own best ``n``), then numbers the at most ``n``
    survivors, so nothing but ``n`` rows per task ever meets in one place.
    """
    best = df.orderBy(*[_col(c) for c in order]).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*[_col(c) for c in order])))


def percent_tenths(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` rounded half up to one decimal, as text such as '33.3'.

    Integer arithmetic keeps the rounding exact: tenths = floor((2000 * part + whole) / (2 * whole)).
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    tenths = F.floor((p * 2000 + w) / (w * 2)).cast("long")
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))


def split_ids(text: ColumnOrName, sep: str = ",") -> Column:
    """A separated list of integer ids to ``array<bigint>``; pieces are trimmed, empty ones dropped.

    Pieces that are not integers are dropped too (``try_cast``), so dirty lists never fail a job.
    """
    pieces = F.transform(F.split(_col(text), sep), lambda x: F.trim(x))
    ids = F.transform(F.filter(pieces, lambda x: x != ""), lambda x: x.try_cast("long"))
    return F.filter(ids, lambda x: x.isNotNull())
