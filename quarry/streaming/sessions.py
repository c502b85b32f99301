"""Spells of activity of every device, kept up to date while the install log arrives.

A session is a longest run of a device's report dates, each at most ``GAP_DAYS`` after the one
before. Each device's open sessions are state of the stream. A row may arrive up to
``LATE_DAYS`` days after its report date and may then lengthen a session or join two; later
rows are set aside in a table of their own. Dates that no such row can reach any more are
kept as a count only, and a session that none can lengthen is written for good and
forgotten.

Every micro-batch writes one folder of rows: for each device it touched, the sessions that are
closed and those that are open now. A micro-batch that runs again after a stop writes the same
folder again. ``read_sessions`` takes all closed sessions and each device's latest open ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.session import ship_package

LOG_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
GAP_DAYS = 7
LATE_DAYS = 12
# Rows may overtake each other by this much on their way; later ones are dropped by Spark.
DISORDER = "1 day"
DAY_MS = 86_400_000

# Dates are days since 1970. ``past`` is the part of a session that cannot change inside:
# its first and last date and its number of dates; ``dates`` are those that still can.
STATE = "past array<int>, dates array<int>"
FOUND = "user_id string, first_day int, last_day int, report_days long, closed boolean"


def sessions_of(past: list[int], dates: list[int]) -> list[list[int]]:
    """First date, last date and number of dates of each session, in order."""
    found = [list(past)] if past else []
    for day in dates:
        if found and day - found[-1][1] <= GAP_DAYS:
            found[-1][1] = day
            found[-1][2] += 1
        else:
            found.append([day, day, 1])
    return found


def settle(past: list[int], dates: list[int], reach: int) -> tuple[list[list[int]], list[int], list[int]]:
    """Closed sessions, and the state that is left, when no more dates before ``reach`` can come."""
    closed = [session for session in sessions_of(past, dates) if session[1] + GAP_DAYS < reach]
    after = closed[-1][1] if closed else -1
    if past and past[1] <= after:
        past = []
    dates = [day for day in dates if day > after]
    # What is left before ``reach`` lies within one gap, so it belongs to one session.
    old = sessions_of(past, [day for day in dates if day < reach])
    return closed, old[0] if old else [], [day for day in dates if day >= reach]


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a device's new dates to its state and give its sessions as they are now."""
    past, dates = (list(part) for part in state.get) if state.exists else ([], [])
    new = {int(day) for batch in batches for day in batch["day"]}
    dates = sorted(new | set(dates))
    reach = state.getCurrentWatermarkMs() // DAY_MS - LATE_DAYS + 1
    closed, past, dates = settle(past, dates, reach)
    open_now = sessions_of(past, dates)
    if open_now:
        state.update((past, dates))
        # The moment from which on no row can lengthen the first open session.
        state.setTimeoutTimestamp((open_now[0][1] + GAP_DAYS + LATE_DAYS) * DAY_MS)
    elif state.exists:
        state.remove()
    rows = [(key[0], *session, True) for session in closed]
    rows += [(key[0], *session, False) for session in open_now]
    yield pd.DataFrame(rows, columns=["user_id", "first_day", "last_day", "report_days", "closed"])


def _log(spark: SparkSession, inbox: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    day = F.unix_date("report_date")
    late = F.unix_millis("received_at") >= (day + LATE_DAYS).cast("long") * DAY_MS
    return reader.parquet(inbox).where("report_date is not null and user_id is not null").withColumn("day", day).withColumn("late", late)


def start_device_sessions(
    spark: SparkSession, inbox: str, out_dir: str, checkpoint_dir: str, trigger_seconds: int = 60, available_now: bool = False, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Follow install-log files in ``inbox``, which arrive in the order of ``received_at``.

    ``out_dir/sessions`` gets the sessions and ``out_dir/too_late`` the rows that came too late,
    each from a query of its own. ``available_now`` processes what is there and stops.
    """
    ship_package(spark)
    when = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    log = _log(spark, inbox, max_files_per_trigger)
    on_time = log.where("not late").select("user_id", "day", "received_at").withWatermark("received_at", DISORDER)
    found = on_time.groupBy("user_id").applyInPandasWithState(_follow, FOUND, STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/sessions/batch_id={batch_id}")

    too_late = log.where("late").select(*LOG_SCHEMA.names).writeStream.format("parquet").option("path", f"{out_dir}/too_late")
    return [
        found.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir}/sessions").trigger(**when).start(),
        too_late.option("checkpointLocation", f"{checkpoint_dir}/too_late").trigger(**when).start(),
    ]


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions so far, open ones included: ``user_id, first_date, last_date, report_days``."""
    rows = spark.read.schema(f"{FOUND}, batch_id long").parquet(f"{out_dir}/sessions")
    latest = rows.groupBy("user_id").agg(F.max("batch_id").alias("latest"))
    now = rows.join(latest, "user_id").where("closed or batch_id = latest")
    return now.select("user_id", F.date_from_unix_date("first_day").alias("first_date"), F.date_from_unix_date("last_day").alias("last_date"), "report_days")
