"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from claimlens.sources.files import is_dir

FILES_PER_BATCH = 1000


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream of its files, oldest first.

    ``path`` is a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, streamed by filtering its folder on
    the file's name. A micro-batch takes ``FILES_PER_BATCH`` files unless told
    otherwise, so a long backlog is worked off in steps that each commit.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress and state live in ``checkpoint``.

    Starting again with the same checkpoint continues after the last
    committed micro-batch, so no input is counted twice.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
