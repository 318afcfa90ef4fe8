"""Intermediate tables in the session's shared work folder, and joins that respect their size."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import work_path

# A stored table of at most this many bytes may be sent whole to every executor, by way of the driver.
SMALL_BYTES = 128 << 20


def stored(frame: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write ``frame`` once to a new folder and read it from there.

    Later steps start from the files, so a lost executor costs a re-read and not the work before.
    """
    path = work_path(frame.sparkSession, "corpus", name)
    frame.write.partitionBy(*partitions).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _value_bytes(kind: T.DataType, value: Column) -> Column:
    """The bytes that a row holds for ``value``; the elements of an array count with a fixed size."""
    if isinstance(kind, T.ArrayType):
        fields = len(kind.elementType) if isinstance(kind.elementType, T.StructType) else 0
        return 24 + F.greatest(F.coalesce(F.size(value), F.lit(0)), F.lit(0)) * (16 + 8 * fields)
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(8)


def is_small(found: DataFrame) -> bool:
    """Whether all rows of ``found`` together have at most SMALL_BYTES."""
    row = sum((_value_bytes(field.dataType, F.col(f"`{field.name}`")) for field in found.schema), F.lit(16))
    return (found.agg(F.sum(row.cast("long"))).first()[0] or 0) <= SMALL_BYTES


def join_stored(texts: DataFrame, found: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join documents with a stored table about them.

    A small table goes to the documents, which then needn't be shuffled with their texts; a larger
    one is left to a shuffled join.  Its bytes decide: few rows may have very long arrays.
    """
    return texts.join(F.broadcast(found) if is_small(found) else found, on, how)


def own_names(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keep the caller's columns apart from the working columns of ``step``, which start with an underscore.

    Columns of the documents that start with one have a number for a name while ``step`` runs.
    """
    @wraps(step)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        numbered = {name: f"_{at}" for at, name in enumerate(docs.columns) if name.startswith("_")}
        if not numbered:
            return step(docs, *args, **kwargs)
        found = step(docs.toDF(*[numbered.get(name, name) for name in docs.columns]), *args, **kwargs)
        names = {number: name for name, number in numbered.items()}
        return found.toDF(*[names.get(name, name) for name in found.columns])
    return run
