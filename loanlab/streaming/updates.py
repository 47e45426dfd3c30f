"""Structured Streaming over the loan status-change feed.

The feed is delivered at least once: a redelivered change repeats its whole
row, and changes of one loan may arrive out of event-time order. Every job
here therefore starts by removing repeated ``update_id`` values with
``dropDuplicates``, whose state store by default remembers each id seen, so
the results are exact whatever the arrival order (an optional redelivery
horizon bounds that state instead).

Results that are updated in place (current status per loan, status totals,
hourly funded totals) are written from ``foreachBatch`` as table versions
tagged with the batch id; hours that can no longer change are appended
once to a final table. A batch that Spark replays after a failure finds
its version already committed and writes nothing, so a restart neither
loses nor double-counts a change. Stream progress lives in a checkpoint
folder under the warehouse root. ``current_status`` and ``status_totals``
compute the same results in batch, e.g. over a landed copy of the feed.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from loanlab.plans import preset
from loanlab.sources.tables import TableStore
from loanlab.streaming import loan_state

# Declared schema of the update feed.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("loan_id", LongType()),
        StructField("status", StringType()),
        StructField("funded_amount", DoubleType()),
        StructField("num_lenders_total", LongType()),
        StructField("event_time", TimestampType()),
        StructField("ingest_time", TimestampType()),
    ]
)


# Columns of the per-loan status table.
STATUS_SCHEMA = (
    "loan_id bigint, status string, funded_amount double, num_lenders_total bigint, "
    "last_event_time timestamp, changes bigint"
)


def read_update_feed(
    spark: SparkSession,
    folder: str,
    names: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | str = UPDATE_SCHEMA,
) -> DataFrame:
    """Stream the feed stored in ``folder`` under ``names``, a table name or a glob.

    A table may be one Parquet file or a folder of part files. The last
    character goes into brackets: a glob that matches the same names, which
    the file source accepts for files and folders alike.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{names[:-1]}[{names[-1]}]")


def distinct_changes(feed: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Each change once: rows with a repeated ``update_id`` are dropped.

    By default every id is remembered for good, which is exact whatever the
    redelivery delay; the state grows with the number of changes, so use a
    disk-backed state store (RocksDB) at scale. With ``redelivery_horizon``
    (e.g. ``"7 days"``) an id is forgotten once the ingest-time watermark
    passes it by that much (``dropDuplicatesWithinWatermark``), which bounds
    the state; a copy redelivered later than that would count again.
    """
    if redelivery_horizon is None:
        return feed.dropDuplicates(["update_id"])
    return feed.withWatermark("ingest_time", redelivery_horizon).dropDuplicatesWithinWatermark(["update_id"])


def normalised_status(col: str = "status"):
    """Status lower-cased and trimmed of spaces; NULL stays NULL."""
    return F.lower(F.trim(F.col(col)))


def current_status(changes: DataFrame) -> DataFrame:
    """Per loan: the change with the greatest (event_time, update_id), and the change count.

    ``max`` over a struct orders by its fields in turn, so the latest event
    wins and ``update_id`` breaks ties; being an ordinary aggregate, it runs
    with partial aggregation in batch and as keyed state in a stream.
    """
    latest = F.max(F.struct("event_time", "update_id", "status", "funded_amount", "num_lenders_total"))
    per_loan = changes.groupBy("loan_id").agg(latest.alias("__latest"), F.count(F.lit(1)).alias("changes"))
    return per_loan.select(
        "loan_id",
        normalised_status("__latest.status").alias("status"),
        F.col("__latest.funded_amount").alias("funded_amount"),
        F.col("__latest.num_lenders_total").alias("num_lenders_total"),
        F.col("__latest.event_time").alias("last_event_time"),
        F.col("changes").cast("bigint").alias("changes"),
    )


def status_totals(status: DataFrame) -> DataFrame:
    """Loans per current status; NULL is its own group."""
    return status.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("loans"))


def counted_funding(changes: DataFrame, late_after_seconds: int = preset.LATE_AFTER_SECONDS) -> DataFrame:
    """Funding changes that count in their event-time hour.

    A change counts when its status is 'funded' (after trimming and lower
    casing) and it arrived at most ``late_after_seconds`` after the end of
    its hour. The rule is per row, so the result does not depend on how
    the feed is cut into micro-batches.
    """
    # End of the event's UTC hour, from epoch seconds so the session time zone plays no part.
    window_end = F.timestamp_seconds((F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)) + 1) * 3600)
    on_time = F.col("ingest_time") <= window_end + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return changes.where((normalised_status() == F.lit("funded")) & on_time)


def funded_per_hour(counted: DataFrame) -> DataFrame:
    """Counted funding changes and their funded amount per event-time hour.

    ``last_ingest``, the latest arrival among a window's counted changes,
    tells the sink how far the feed has got, for closing windows.
    """
    hourly = counted.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("funded_changes"),
        F.sum("funded_amount").cast("double").alias("funded_amount"),
        F.max("ingest_time").alias("last_ingest"),
    )
    return hourly.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "funded_changes",
        "funded_amount",
        "last_ingest",
    )


# Sinks ---------------------------------------------------------------------------


def upsert_batch(store: TableStore, name: str, key: list[str], batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of keyed rows into table ``name``, once per batch id."""
    tag = f"b{batch_id}"
    if store.exists(name, tag):
        return
    previous = store.latest_version(name)
    if previous is None:
        merged = batch
    else:
        merged = replace_keys(store.read(name, previous), batch, key)
    store.write(name, merged, tag=tag, stamp=f"{batch_id:015d}")


def replace_keys(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch rows.

    Keys compare NULL-safely, so a NULL key (e.g. the NULL status group)
    replaces its earlier row like any other value.
    """
    cond = None
    for k in key:
        c = target[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = target.join(batch.select(*key), cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


class StreamOutputs:
    """Where one feed's streaming jobs keep their checkpoints and tables."""

    def __init__(self, store: TableStore):
        self.store = store

    def checkpoint(self, job: str) -> str:
        return self.store.path(f"_checkpoints/{job}")


_CHECKPOINT_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def run_until_caught_up(query_builder, checkpoint: str) -> None:
    """Start a query that processes everything available, then wait for it.

    Calls on the same checkpoint from several threads of one process run one
    after the other, since Spark allows one active query per checkpoint; the
    later call then finds nothing new to process.
    """
    with _LOCKS_GUARD:
        lock = _CHECKPOINT_LOCKS.setdefault(checkpoint, threading.Lock())
    with lock:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def run_status_stream(feed: DataFrame, outputs: StreamOutputs, redelivery_horizon: str | None = None) -> None:
    """Keep the per-loan status changelog and the status totals up to date.

    See ``loan_state`` for the tables; ``loan_status_table`` reads the
    current status per loan.
    """
    store = outputs.store
    changed = current_status(distinct_changes(feed, redelivery_horizon))

    def write(batch: DataFrame, batch_id: int) -> None:
        loan_state.write_batch(store, batch, batch_id)

    run_until_caught_up(changed.writeStream.outputMode("update").foreachBatch(write), outputs.checkpoint("loan_status"))


def loan_status_table(outputs: StreamOutputs) -> DataFrame:
    """Current status of every loan seen in the feed (empty before any change)."""
    table = loan_state.current_status_table(outputs.store)
    if table is None:
        spark = outputs.store.spark
        return spark.createDataFrame([], STATUS_SCHEMA)
    return table


def status_totals_table(outputs: StreamOutputs) -> DataFrame:
    """Loans per current status, as of the last processed micro-batch."""
    return outputs.store.read_or_empty(loan_state.TOTALS, "status string, loans bigint")


# Columns of the hourly funding table.
FUNDED_PER_HOUR_SCHEMA = "window_start timestamp, window_end timestamp, funded_changes bigint, funded_amount double"


HOURLY = "funded_per_hour"
FINAL_HOURS = "funded_per_hour_final"


def funded_per_hour_table(outputs: StreamOutputs) -> DataFrame:
    """Funding changes and amount per event-time hour, as of the last micro-batch."""
    store = outputs.store
    if store.latest_version(HOURLY) is None:
        return store.spark.createDataFrame([], FUNDED_PER_HOUR_SCHEMA)
    return store.read(HOURLY).select("window_start", "window_end", "funded_changes", "funded_amount")


def final_hours_table(outputs: StreamOutputs) -> DataFrame:
    """Hours that can no longer change, each appended once, when it closed."""
    store = outputs.store
    versions = store.committed_versions(FINAL_HOURS)
    if not versions:
        return store.spark.createDataFrame([], FUNDED_PER_HOUR_SCHEMA)
    paths = [f"{store.path(FINAL_HOURS)}/{v}" for v in versions]
    return store.spark.read.schema(FUNDED_PER_HOUR_SCHEMA).parquet(*paths)


def _batch_of(version: str) -> int:
    return int(version[1:].split("-", 1)[0])


def emit_final_hours(store: TableStore, batch_id: int, late_after_seconds: int) -> None:
    """Append the hours that closed in this micro-batch to ``funded_per_hour_final``.

    The feed arrives in ingest-time order, so once a counted change has
    arrived more than the lateness allowance after an hour's end, no later
    change can count for that hour: it is final. The newest arrival seen is
    the largest ``last_ingest`` of the hourly table, which only grows, so
    each hour closes in exactly one batch.
    """
    tag = f"b{batch_id}"
    if store.exists(FINAL_HOURS, tag):
        return
    allowance = F.make_dt_interval(secs=F.lit(late_after_seconds))
    closes_at = F.col("window_end") + allowance
    current = store.read(HOURLY, store.latest_version(HOURLY, tag))
    now = current.agg(F.max("last_ingest").alias("__now"))
    closed = current.crossJoin(F.broadcast(now)).where(closes_at < F.col("__now"))
    previous = store.latest_version(HOURLY, keep=lambda v: _batch_of(v) < batch_id)
    if previous is not None:
        before = store.read(HOURLY, previous).agg(F.max("last_ingest").alias("__before"))
        closed = closed.crossJoin(F.broadcast(before)).where(
            F.col("__before").isNull() | ~(closes_at < F.col("__before"))
        )
    columns = ["window_start", "window_end", "funded_changes", "funded_amount"]
    store.write(FINAL_HOURS, closed.select(*columns), tag=tag, stamp=f"{batch_id:015d}")


def run_funded_per_hour_stream(
    feed: DataFrame,
    outputs: StreamOutputs,
    late_after_seconds: int = preset.LATE_AFTER_SECONDS,
    redelivery_horizon: str | None = None,
) -> None:
    """Keep ``funded_per_hour`` up to date and append closed hours to ``funded_per_hour_final``.

    Every hour with a counted change is upserted as it changes, so the table
    holds the final result once the feed is read. There is no watermark: the
    lateness rule is applied to each row, and a change dated ahead of the
    clock must not push out the hours still open. The state is one row an hour.
    """
    store = outputs.store
    counted = counted_funding(distinct_changes(feed, redelivery_horizon), late_after_seconds)
    hourly = funded_per_hour(counted)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(store, HOURLY, ["window_start"], batch, batch_id)
        emit_final_hours(store, batch_id, late_after_seconds)

    run_until_caught_up(hourly.writeStream.outputMode("update").foreachBatch(write), outputs.checkpoint("funded_per_hour"))


def run_dedup_stream(feed: DataFrame, outputs: StreamOutputs, redelivery_horizon: str | None = None) -> str:
    """Append each distinct change once to the ``update_log`` Parquet table; return its path.

    The file sink records committed files in its own log, so a restarted
    query writes no change twice and readers see only committed files.
    """
    path = outputs.store.path("update_log")
    writer = distinct_changes(feed, redelivery_horizon).writeStream.format("parquet").option("path", path).outputMode("append")
    run_until_caught_up(writer, outputs.checkpoint("update_log"))
    return path
