"""Word counts per 20-second batch of files arriving in an inbox folder.

Each file belongs to the batch window that contains its arrival time (its modification
time), windows being aligned to multiples of the batch length since the epoch. Counts
never carry over between windows.

Exactly-once: every micro-batch writes its partial counts to ``parts/window=W/batch_id=N``
with a dynamic partition overwrite, so a micro-batch replayed after a restart replaces its
own output instead of adding to it; the checkpoint makes sure every file is read by
exactly one committed micro-batch. A window's final counts are the sum of its partial
counts over micro-batches, read from that window's folder alone. Every micro-batch notes
the windows still open in ``ledger/batch_id=N``, and a restart goes on from the last note,
so the cost of a micro-batch does not grow with what the stream has seen.

Files arrive in order, so once a file with a later arrival is seen, every earlier
window is complete; its top words are then published to ``top/batch_start=...``. A file
that comes late all the same opens its window again. ``finish`` publishes the windows
still open when the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.text import top_k_per_group
from quarry.operators.wordcount import words
from quarry.streaming.backlog import limited

BATCH_SECONDS = 20
TOP_WORDS = 10
COUNTS_SCHEMA = "batch_start timestamp, word string, count long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _delete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class WordCountStream:
    """A restartable per-window word count over an inbox of text files."""

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str, checkpoint_dir: str, batch_seconds: int = BATCH_SECONDS, top_n: int = TOP_WORDS):
        self.spark = spark
        self.inbox = inbox
        self.out_dir = out_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.batch_seconds = batch_seconds
        self.top_n = top_n
        self._max_files: int | None = None
        # Windows seen but not yet published; windows complete in arrival order, so this
        # stays small however long the stream runs. Loaded from disk once per start.
        self._open_cache: set[int] | None = None
        # Folders of this run's notes of open windows.
        self._notes: list[str] = []

    @property
    def parts_dir(self) -> str:
        return f"{self.out_dir}/parts"

    @property
    def top_dir(self) -> str:
        return f"{self.out_dir}/top"

    @property
    def ledger_dir(self) -> str:
        return f"{self.out_dir}/ledger"

    def _lines(self) -> DataFrame:
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        raw = limited(reader, self._max_files).text(self.inbox)
        return raw.select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"))

    def _window_start(self) -> F.Column:
        return F.window("arrived_at", f"{self.batch_seconds} seconds").start

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_start", self._window_start()).withColumn("window", F.unix_seconds("batch_start")).persist()
        counts = words(batch, "line", keep=["window", "batch_start"]).groupBy("window", "batch_start", "word").agg(F.count(F.lit(1)).alias("count"))
        # Each window's counts meet in few tasks, so a micro-batch writes few files for each window.
        (
            counts.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .hint("rebalance", "window")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window", "batch_id")
            .parquet(self.parts_dir)
        )
        # One small aggregate gives the windows this micro-batch touched and its latest arrival.
        touched = batch.groupBy("window").agg(F.max(F.unix_seconds("arrived_at")).alias("latest")).collect()
        batch.unpersist()
        if touched:
            self._open().update(r["window"] for r in touched)
            self._note_open(batch_id)
            self.publish(before=max(r["latest"] for r in touched))

    def _note_open(self, batch_id: int) -> None:
        """Write down the open windows before they are published; a run keeps its last two notes."""
        path = f"{self.ledger_dir}/batch_id={batch_id}"
        self.spark.createDataFrame([(w,) for w in sorted(self._open())], "window long").coalesce(1).write.mode("overwrite").parquet(path)
        self._notes.append(path)
        if len(self._notes) > 2:
            _delete(self.spark, self._notes.pop(0))

    def start(self, trigger_seconds: int | None = BATCH_SECONDS, available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start the stream; ``available_now`` processes what is in the inbox and stops.

        A micro-batch takes files up to a fixed amount of text, or ``max_files_per_trigger`` files.
        """
        self._max_files = max_files_per_trigger
        self._open_cache = None
        self._notes = []
        writer = self._lines().writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()

    def counts(self, windows: list | None = None) -> DataFrame:
        """Final counts per window and word: the sum of the micro-batch partial counts.

        ``windows`` (starts in seconds since the epoch) restricts the read to their folders.
        """
        folders = [self.parts_dir] if windows is None else [f"{self.parts_dir}/window={w}" for w in windows]
        folders = [folder for folder in folders if _exists(self.spark, folder)]  # a window without words has none
        if not folders:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        parts = self.spark.read.schema(COUNTS_SCHEMA).option("basePath", self.parts_dir).parquet(*folders)
        return parts.groupBy("batch_start", "word").agg(F.sum("count").cast("long").alias("count"))

    def _open(self) -> set[int]:
        """Windows with counts that are not published yet; after a restart, those of the last note."""
        if self._open_cache is None:
            self._open_cache = set()
            if _exists(self.spark, self.ledger_dir):
                notes = self.spark.read.schema("window long, batch_id long").parquet(self.ledger_dir)
                last = notes.select(F.max("batch_id")).first()[0]
                self._open_cache = {r["window"] for r in notes.where(F.col("batch_id") == F.lit(last)).collect()}
        return self._open_cache

    def publish(self, before: int | None = None) -> None:
        """Write the top words of every open window that ends at or before ``before`` (epoch seconds).

        With ``before=None`` all open windows are published (the stream has stopped).
        """
        windows = [w for w in self._open() if before is None or w + self.batch_seconds <= before]
        if not windows:
            return
        ready = self.counts(windows)
        # Dynamic overwrite replaces just these windows, so publishing twice is harmless.
        (
            top_words(ready, self.top_n)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_start")
            .parquet(self.top_dir)
        )
        self._open().difference_update(windows)

    def finish(self) -> None:
        """Publish the windows still open when the stream stopped."""
        self.publish(before=None)

    def top_words(self) -> DataFrame:
        if not _exists(self.spark, self.top_dir):
            return self.spark.createDataFrame([], "batch_start timestamp, rank int, word string, count long")
        return self.spark.read.parquet(self.top_dir).select("batch_start", "rank", "word", "count")


def top_words(counts: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` most frequent words of each window, ties by word: ``(batch_start, rank, word, count)``."""
    return top_k_per_group(counts, "batch_start", "count", "word", n, decimals=None).select("batch_start", "rank", "word", "count")
