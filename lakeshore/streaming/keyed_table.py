"""A keyed table kept up to date by micro-batches, stored as levels of Parquet files.

A batch writes only its own rows, as a new level.  Readers put the levels together and combine the
rows of each key.  A level is merged with the one before it unless that is at least twice as large,
so there are few levels, and a row is rewritten only as often as the table doubles.  The levels that
make up the table are listed in a commit per batch.  Doing a batch again finds its commit and changes
nothing, and nothing is written over: files of merged levels stay until an operator of the table
removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT = "batch_id long, levels array<struct<path: string, rows: long>>, schema string"


def keep_newest(keys: Sequence[str], order: Sequence[str | Column]) -> Callable[[DataFrame], DataFrame]:
    """Combine rows by keeping the one with the greatest ``order`` of each key."""
    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        newest = F.max_by(F.struct(*rest), F.struct(*order)).alias("_newest")
        return rows.groupBy(*keys).agg(newest).select(*[F.col(k) if k in keys else F.col(f"_newest.{k}").alias(k) for k in rows.columns])
    return combine


class KeyedTable:
    """The table under ``root``, with a row for each value of ``keys``.

    ``combine(rows)`` leaves one row per key and keeps the columns.  It must give the same in
    whatever order and groups rows are combined, as a maximum, a sum or the newest row do.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.keys, self.combine = spark, root.rstrip("/"), list(keys), combine

    def _commits(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT).option("recursiveFileLookup", True).json(f"{self.root}/_commits{path}")
        except AnalysisException:
            return None

    def _commit_of(self, batch_id: int) -> Row | None:
        found = self._commits(f"/{batch_id}")
        return None if found is None else found.first()

    def commit(self, before: int | None = None) -> Row | None:
        """The commit of the latest batch, or of the latest ``before`` a batch id."""
        found = self._commit_of(before - 1) if before else None
        if found is None and (commits := self._commits("")) is not None:
            if before is not None:
                commits = commits.where(F.col("batch_id") < before)
            found = commits.agg(F.max_by(F.struct("*"), "batch_id").alias("c")).first()["c"]
        return found

    def _load(self, levels: Sequence[Row], schema: str) -> list[DataFrame]:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        return [reader.parquet(level["path"]) for level in levels]

    def _write(self, rows: DataFrame, batch_id: int) -> Row:
        path = f"{self.root}/level={batch_id}-{uuid.uuid4().hex}"
        # Sorted files let readers skip the pages of other keys.
        rows.sortWithinPartitions(*self.keys).write.parquet(path)
        return Row(path=path, rows=self.spark.read.schema(rows.schema).parquet(path).count())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, unless that was done before."""
        batch_id = int(batch_id)
        if self._commit_of(batch_id) is not None:
            return
        last, rows = self.commit(before=batch_id), self.combine(batch)
        schema = rows.schema.json() if last is None else last["schema"]
        levels = [*(last["levels"] if last else []), self._write(rows, batch_id)]
        merged = [levels.pop()]
        while levels and levels[-1]["rows"] < 2 * sum(level["rows"] for level in merged):
            merged.append(levels.pop())
        if len(merged) > 1:
            merged = [self._write(self.combine(reduce(DataFrame.unionByName, self._load(merged, schema))), batch_id)]
        done = [(batch_id, [tuple(level) for level in levels + merged], schema)]
        self.spark.createDataFrame(done, _COMMIT).coalesce(1).write.mode("append").json(f"{self.root}/_commits/{batch_id}")

    def read(self, before: int | None = None, where: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """The table, or as it was ``before`` a batch.  ``where`` may choose keys in each level, before rows are combined."""
        commit = self.commit(before)
        if commit is None:
            return None
        levels = [where(level) if where else level for level in self._load(commit["levels"], commit["schema"])]
        return levels[0] if len(levels) == 1 else self.combine(reduce(DataFrame.unionByName, levels))

    def rows_of(self, wanted: DataFrame, before: int | None = None) -> DataFrame | None:
        """The rows whose keys, or the first of them, are in ``wanted``.  Parts of the table outside the range of the
        first key are skipped."""
        key = self.keys[0]
        low, high = wanted.agg(F.min(key), F.max(key)).first()
        wanted = wanted.select(*[k for k in self.keys if k in wanted.columns]).distinct()
        return self.read(before, partial(_chosen, key=key, low=low, high=high, wanted=wanted))


def _chosen(level: DataFrame, key: str, low, high, wanted: DataFrame) -> DataFrame:
    return level.where(F.col(key).between(F.lit(low), F.lit(high))).join(wanted, wanted.columns, "left_semi")
