"""Incremental ingest of land-purchase deliveries with Structured Streaming.

The deliveries are read as a file stream with their declared schema.  Each
micro-batch is upserted into a :class:`~hexatlas.operators.purchases.VersionedTable`
by ``tpl_id`` with the current-version rule (newest ``source_date``, then
newest ``fid``).  Progress is kept in the stream checkpoint.  The rule is a
maximum, so a batch that is applied again after a restart, or by a stream with
a new checkpoint, changes nothing, and late rows with an older ``source_date``
never replace a newer stored version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexatlas.operators.purchases import VersionedTable
from hexatlas.sources.tables import table_schema


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over land-purchase Parquet files at ``source``
    (a folder of delivery files, searched recursively, or one file)."""
    reader = spark.readStream.schema(table_schema("land_purchases")).option("recursiveFileLookup", "true")
    source = source.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # one delivery file: watch its folder, keeping only that file name
        source, name = source.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def upsert_stream(stream: DataFrame, table: VersionedTable, checkpoint: str, query_name: str | None = None):
    """Start the upsert of ``stream`` into ``table``; processes what is
    available now and stops.  Returns the streaming query handle."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def ingest(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every delivery available at ``source`` into the current table
    at ``table_root`` and return that table."""
    table = VersionedTable(spark, table_root)
    query = upsert_stream(delivery_stream(spark, source, max_files_per_trigger), table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    result = table.read()
    if result is None:
        return spark.createDataFrame([], table_schema("land_purchases"))
    return result
