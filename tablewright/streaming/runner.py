"""Starting streaming queries and keeping their state across restarts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.sinks import versions
from tablewright.sinks.keyed import latest_per_key
from tablewright.sources.text import with_file_names

EPOCH_COL = "epoch_id"


class TextFiles(NamedTuple):
    """A stream source: a folder, with its subfolders, in which text files arrive."""
    folder: str


def read_stream(spark: SparkSession, source: str | tuple[str, str] | TextFiles, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files that arrive in a folder.

    ``source`` is a folder of Parquet files, ``(folder, glob)`` to take only the files whose names
    match ``glob`` (for example the files of one table in a shared data folder), or
    :class:`TextFiles`, which gives the columns ``line`` and ``source_file``.
    """
    if isinstance(source, TextFiles):
        reader = spark.readStream.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return with_file_names(reader.text(source.folder))
    reader = spark.readStream.schema(schema)
    if isinstance(source, tuple):
        source, glob = source
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_files(data_dir: str, name: str) -> str:
    """The stream source of table ``name`` in a data folder holding ``<name>.parquet``, a file or a folder of files.

    It is a pattern that only this name fits, as a stream takes a plain path for a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, path: str | None = None) -> StreamingQuery:
    """Start a query; ``available_now`` processes everything present and then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def epoch_upserts(table_path: str):
    """A ``foreachBatch`` function that stores each micro-batch of updated rows under its own
    ``epoch_id`` partition. A replayed batch overwrites the same partition, so the table is
    the same whether a batch ran once or again after a failure."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH_COL, F.lit(epoch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH_COL).parquet(table_path))

    return write


def keyed_upserts(table_path: str, schema: str, keys: list[str], values: list[str], compact_every: int = 100):
    """:func:`epoch_upserts` for a table that is read by key, with all keys put together every so many batches.

    The current value of every key is then published as a version beside the epochs, and readers take it and the epochs
    after it. So a read opens at most ``compact_every`` epochs, however long the stream has run. A batch that runs again
    after a stop finds its version published, or publishes the same one.
    """
    store = epoch_upserts(table_path)

    def write(batch: DataFrame, epoch_id: int) -> None:
        store(batch, epoch_id)
        if (epoch_id + 1) % compact_every == 0:
            versions.publish(read_epoch_upserts(batch.sparkSession, table_path, schema, keys, values), _compacted(table_path), epoch_id)

    return write


def _compacted(table_path: str) -> str:
    return f"{table_path}/_compacted"  # readers of the folder skip such names


def epochs(spark: SparkSession, table_path: str) -> list[int]:
    """The epochs stored so far in a table of :func:`epoch_upserts`, which need not exist yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{EPOCH_COL}="))


def read_epoch_upserts(spark: SparkSession, table_path: str, schema: str, keys: list[str],
                       values: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest epoch that updated it."""
    columns = f"{schema}, {EPOCH_COL} long"
    whole = versions.versions(spark, _compacted(table_path))
    last = whole[-1] if whole else -1
    later = [f"{table_path}/{EPOCH_COL}={epoch}" for epoch in epochs(spark, table_path) if epoch > last]
    stored = spark.read.schema(columns).option("basePath", table_path).parquet(*later) if later else spark.createDataFrame([], columns)
    if whole:
        before = versions.read_version(spark, _compacted(table_path), schema, last)
        stored = stored.unionByName(before.withColumn(EPOCH_COL, F.lit(last).cast("long")))
    return latest_per_key(stored, keys, [EPOCH_COL], values)
