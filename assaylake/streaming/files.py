"""Continuous ingestion of landed binding CSV files and protein JSON documents.

Each landed file is processed once: the stream's checkpoint records which files were
taken, and every micro-batch writes to its own ``batch_id`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from assaylake.sources import binding_csv as B
from assaylake.sources import protein_json as J

log = logging.getLogger(__name__)

#: Default: the logical file name is the landed file's own name.
OWN_NAME = r"([^/]+)$"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _part(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def landed_files(spark: SparkSession) -> DataStreamReader:
    """A reader of landed files that looks up a batch's files in a few tasks per core.

    By default Spark starts a task for every file, which takes longer than reading small files.
    The setting stays with the session; a lower one is kept.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS_CONF)) > tasks:
        spark.conf.set(LISTING_TASKS_CONF, tasks)
    return spark.readStream


def limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """``reader`` taking at most ``max_files`` files, or files of about ``max_bytes`` together, per batch.

    A batch costs about the same however little it holds. Where many small files land, a limit
    in bytes keeps the number of batches in proportion to the data, not to the files.
    """
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def binding_line_stream(
    spark: SparkSession,
    landing: str,
    name_pattern: str = OWN_NAME,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of CSV files landing under ``landing``, with file name and split position.

    ``name_pattern`` extracts the logical file name from the path (first group). Give one limit
    of a batch at most, as for :func:`limited`.
    """
    reader = limited(landed_files(spark).option("recursiveFileLookup", "true"), max_files_per_trigger, max_bytes_per_trigger)
    return reader.text(landing, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.regexp_extract(F.col("_metadata.file_path"), name_pattern, 1).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Give a micro-batch's lines 1-based numbers within their file.

    Lines are numbered within each split in scan order and shifted by the sizes of the
    file's earlier splits, as in :func:`assaylake.sources.binding_csv.read_csv_lines`.
    """
    raw = batch.withColumn("_mid", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return raw.join(splits, ["_path", "_block"]).select(
        "file_name", (F.col("_mid") - F.col("_first") + F.col("_off") + 1).alias("line_no"), "line"
    )


BINDING_STREAM_COLUMNS = ["file_name", "line_no", *B.REQUIRED_COLUMNS, *B.OPTIONAL_COLUMNS, "run_id"]


def start_binding_ingest(stream: DataFrame, table: str, report: str, checkpoint: str, run_id: int, trigger: dict | None = None) -> StreamingQuery:
    """Parse each landed binding file as the batch loader does and append its typed rows.

    Header-only files add no rows and are listed in ``report`` with their header check.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).persist()
        try:
            checks = B.header_check(lines)
            checks.write.mode("overwrite").parquet(_part(report, batch_id))
            rows = B.typed_rows(lines).withColumn("run_id", F.lit(run_id).cast("int"))
            rows.select(*BINDING_STREAM_COLUMNS).write.mode("overwrite").parquet(_part(table, batch_id))
        finally:
            lines.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def document_stream(
    spark: SparkSession,
    landing: str,
    name_pattern: str = OWN_NAME,
    run_pattern: str = r"run_id=(\d+)",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Protein documents landing under ``landing``, one document per file.

    The run of a document is read from its path (``run_pattern``), the document name from
    ``name_pattern``. Give one limit of a batch at most, as for :func:`limited`.
    """
    reader = limited(landed_files(spark).option("recursiveFileLookup", "true"), max_files_per_trigger, max_bytes_per_trigger)
    path = F.col("_metadata.file_path")
    return reader.text(landing, wholetext=True).select(
        F.regexp_extract(path, name_pattern, 1).alias("doc_name"),
        F.regexp_extract(path, run_pattern, 1).cast("long").alias("run_id"),
        F.col("value").alias("body"),
    )


def start_document_ingest(stream: DataFrame, lake: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate landed documents; append accepted records to the staged info and metrics
    tables in the same batch and quarantine rejected documents with their verdict."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = J.with_verdicts(batch).persist()
        try:
            J.rejected(checked).write.mode("overwrite").parquet(_part(f"{lake}/rejected_protein_documents", batch_id))
            J.info_rows(checked).write.mode("overwrite").parquet(_part(f"{lake}/protein_info", batch_id))
            J.metric_rows(checked).write.mode("overwrite").parquet(
                _part(f"{lake}/protein_developability_metrics", batch_id)
            )
        finally:
            checked.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, trigger)
