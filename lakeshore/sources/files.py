"""File readers: text lines, typed CSV (strict or lenient), delimited records, JSON lines and
libsvm feature files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str, recursive: bool = False, with_path: bool = True) -> DataFrame:
    """One row per line of a file or a folder tree (``recursive``), with the source file path."""
    df = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    return df.select("value", F.col("_metadata.file_path").alias("file_path")) if with_path else df


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             lenient: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Typed CSV.  ``lenient`` skips malformed rows (DROPMALFORMED) instead of failing.

    CSV column pruning is switched off for this read, so a row counts as malformed by its whole
    content whichever columns the caller selects.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    df = (spark.read.schema(schema).option("header", header)
          .option("mode", "DROPMALFORMED" if lenient else "FAILFAST").csv(path))
    return df.select(*columns) if columns else df


def parse_delimited(lines: DataFrame, line: str, sep: str, schema: StructType) -> DataFrame:
    """Split unquoted records on a literal separator; keep lines with exactly the schema's field
    count; trim fields and cast them (a field that does not cast drops the line)."""
    parts = F.split(F.col(line), re.escape(sep), -1)
    fields = schema.fields
    cols = [F.trim(parts[i]).try_cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
    ok = F.size(parts) == len(fields)
    for i, f in enumerate(fields):
        ok = ok & (F.trim(parts[i]).isNull() | F.trim(parts[i]).try_cast(f.dataType).isNotNull())
    return lines.where(ok).select(*cols)


def scan_delimited(spark: SparkSession, path: str, sep: str, schema: StructType) -> DataFrame:
    return parse_delimited(spark.read.text(path), "value", sep, schema)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given (declare it for production reads)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse feature vectors from libsvm text files: (label double, features vector).

    Declaring ``num_features`` avoids a pass over the data to find the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)
