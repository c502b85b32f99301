"""Land every line of arriving feed files into a table exactly once.

The inbox receives files of JSON records, one per feed line, carrying the feed file's
name, the line's 0-based position, the arrival time and the line text exactly as
written. The stream reads new files with an explicit schema and appends them to a
Parquet table through the file sink. The sink's commit log and the checkpoint make the
append exactly-once: a restart re-reads only uncommitted files, and readers of the table
see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.backlog import limited

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def start_line_ingest(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    checkpoint_dir: str,
    trigger_seconds: int = 20,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending inbox lines to ``table_dir``; ``available_now`` drains the inbox and stops.

    A micro-batch takes files up to a fixed amount of text, or ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(FEED_LINE_SCHEMA).option("recursiveFileLookup", "true")
    lines = limited(reader, max_files_per_trigger).json(inbox)
    writer = lines.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed lines: only files committed by the stream are visible."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(table_dir)
