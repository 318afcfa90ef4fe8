"""Run Structured Streaming jobs over folders of files, with checkpoints.

A job reads a folder as a file stream (new files are picked up once each, tracked in the
checkpoint), transforms it with the same operators as the batch jobs, and writes each
micro-batch through ``foreachBatch``.  Sinks never write over earlier output: each attempt at a
batch writes a new folder, and a one-row commit naming that folder is appended to ``_commits``
once it is complete.  A batch replayed after a failure finds its commit and is skipped, and
readers take exactly one committed folder per batch id, so replays neither lose nor repeat rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

_COMMITS = "batch_id long, path string"


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                max_files_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A folder as a stream of its files (schema taken from a batch read when not given)."""
    if schema is None:
        schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True,
                processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` as the per-batch sink.

    With ``available_now`` the query processes what is there (in rate-limited batches) and
    stops; otherwise it runs on a ``processing_time`` trigger until stopped.  A batch is kept
    while it is handled, so a handler with several outputs computes it once.
    """
    def handle_once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "5 seconds")
    return writer.foreachBatch(handle_once).start()


def committed_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame | None:
    """(batch_id, path) of every committed batch under ``root``, one path per batch id, or of one batch."""
    folder = f"{root.rstrip('/')}/_commits" + ("" if batch_id is None else f"/{int(batch_id)}")
    try:
        commits = spark.read.schema(_COMMITS).option("recursiveFileLookup", True).json(folder)
    except AnalysisException:
        return None
    return commits.groupBy("batch_id").agg(F.min("path").alias("path"))


def write_batch_once(spark: SparkSession, root: str, batch_id: int, write: Callable[[str], None]) -> str:
    """Write one batch's output under ``root`` unless the batch is already committed.

    ``write(path)`` writes the output to a new folder; the folder is committed afterwards.
    Returns the committed folder of the batch.
    """
    commits = committed_batches(spark, root, batch_id)
    done = None if commits is None else commits.select("path").first()
    if done is not None:
        return done[0]
    target = f"{root.rstrip('/')}/written_batch={int(batch_id)}-{uuid.uuid4().hex}"
    write(target)
    (spark.createDataFrame([(int(batch_id), target)], _COMMITS).coalesce(1)
     .write.mode("append").json(f"{root.rstrip('/')}/_commits/{int(batch_id)}"))
    return target


def write_outputs_once(spark: SparkSession, root: str, batch_id: int, outputs: dict[str, DataFrame]) -> str:
    """Write several outputs of a batch, each to a folder of its name; all of them count, or none."""
    def write(path: str) -> None:
        for name, rows in outputs.items():
            rows.write.parquet(f"{path}/{name}")
    return write_batch_once(spark, root, batch_id, write)


def read_batch(spark: SparkSession, root: str, batch_id: int, output: str, schema: str | StructType) -> DataFrame:
    """One output of one batch under ``root``, or no rows if there was no such batch."""
    commits = committed_batches(spark, root, batch_id)
    done = None if commits is None else commits.select("path").first()
    return spark.createDataFrame([], schema) if done is None else spark.read.schema(schema).parquet(f"{done[0]}/{output}")


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet", schema=None,
                 before: int | None = None, output: str = "") -> DataFrame | None:
    """The committed output of every batch under ``root`` (one attempt per batch id), or of those
    ``before`` a batch id.  ``output`` names one of several outputs."""
    commits = committed_batches(spark, root)
    if commits is not None and before is not None:
        commits = commits.where(F.col("batch_id") < before)
    paths = [] if commits is None else [f"{r.path}/{output}" for r in commits.orderBy("batch_id").collect()]
    if not paths:
        return None
    # With the common root, batches that are split into folders of their own read as one table.
    reader = spark.read.format(fmt).option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths).drop("written_batch")


def without_written(rows: DataFrame, root: str, batch_id: int, key: list[str], day: str) -> DataFrame:
    """Each row of a batch once by ``key``, without those that earlier batches wrote under ``root``.

    A copy of a row has its ``day`` too, so only written rows of the batch's days are read.  However
    late a row comes, its first copy stays.
    """
    rows = rows.dropDuplicates(key)
    written = read_batches(rows.sparkSession, root, before=batch_id)
    if written is None:
        return rows
    days = [row[0] for row in rows.select(day).distinct().collect()]
    return rows.join(written.where(F.col(day).isin(days)).select(key), key, "left_anti")
