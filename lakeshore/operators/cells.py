"""Keyed and versioned tables as DataFrames: row-key lookups, deletes, column copies, cell scans
and multi-version cells.

A wide-column table is modelled as long rows ``(row_key, qualifier, value[, version])``; a
relational table turns into cells with ``to_cells``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.common import top_n_per_group


def get_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys[key]`` (a semi join: each row at most once)."""
    return table.join(keys.select(key), key, "left_semi")


def delete_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows whose ``key`` is listed (an anti join); unknown keys are no-ops."""
    return table.join(keys.select(key), key, "left_anti")


def copy_columns(table: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The key and the chosen columns of every row, nulls kept."""
    return table.select(key, *columns)


def to_cells(table: DataFrame, key: str) -> DataFrame:
    """One ``(row_key, qualifier, value)`` cell per non-null column other than the key."""
    cols = [c for c in table.columns if c != key]
    cells = (table.select(F.col(key).cast("string").alias("row_key"),
                          *[F.col(c).cast("string").alias(c) for c in cols])
             .unpivot("row_key", cols, "qualifier", "value"))
    return cells.where(F.col("value").isNotNull())


def scan_cells(cells: DataFrame, row_filter_qualifier: str, row_filter_value: str,
               qualifier_prefix: str, limit: int) -> DataFrame:
    """A key-ordered scan: rows whose ``row_filter_qualifier`` cell equals ``row_filter_value``,
    the first ``limit`` such rows by row key, and of those only the cells whose qualifier starts
    with ``qualifier_prefix``.  The limit counts rows, not cells.

    The qualifying keys are reduced to ``limit`` with a take-ordered plan (at most ``limit`` per
    task), then joined back, so the limit never gathers more than ``limit`` keys in one place.
    """
    qualifying = (cells.where((F.col("qualifier") == row_filter_qualifier)
                              & (F.col("value") == row_filter_value))
                  .select("row_key").distinct())
    first_rows = qualifying.orderBy("row_key").limit(limit)
    return (cells.where(F.col("qualifier").startswith(qualifier_prefix))
            .join(F.broadcast(first_rows), "row_key", "left_semi")
            .select("row_key", "qualifier", "value"))


def cell_versions(cells: DataFrame, row_key: str, version: str, versions: int = 3,
                  rank_col: str = "version_rank") -> DataFrame:
    """Keep the ``versions`` newest versions of every cell (rank 1 is the newest).

    ``cells`` holds one row per (row_key, version) after puts are applied.  The window runs per
    cell with a group limit, so each task keeps at most ``versions`` rows per cell before any
    exchange of survivors.
    """
    return top_n_per_group(cells, [row_key], [F.col(version).desc()], versions, rank_col)


def delete_newest_version(cells: DataFrame, keys: DataFrame, row_key: str, version: str) -> DataFrame:
    """``cells`` without the newest version of each row key in ``keys``, so that the one before it becomes
    current.  A key that is listed twice loses one version; unknown keys are no-ops."""
    listed = cells.join(keys.select(row_key), row_key, "left_semi")
    newest = listed.groupBy(row_key).agg(F.max(version).alias(version))
    return cells.join(newest, [row_key, version], "left_anti")
