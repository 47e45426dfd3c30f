"""The per-loan status table of the change feed, and status totals by deltas.

The streaming aggregate (``updates.current_status``) emits, per micro-batch,
the new state of every loan that changed. Writes grow with the batch, not
with the number of loans:

- ``loan_status_changes`` gets one version per batch holding only the loans
  that changed; the current table is the latest row per loan over the last
  compacted base (``loan_status_base``) and the changes after it. A base is
  written every ``COMPACT_EVERY`` batches, so reads stay bounded.
- ``loan_status_totals`` is the previous totals, plus one per new status of
  a changed loan, minus one per status it had before. Those earlier
  statuses come from the stored view restricted to the batch's loan ids by
  a semi-join, so the base is scanned in its narrow columns but never
  shuffled.

Each write is tagged with its batch id and skipped when already committed,
and a replayed batch sees the view as of the batch before it, so replays
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.sources.tables import TableStore

COMPACT_EVERY = 16

STATUS_COLUMNS = ["loan_id", "status", "funded_amount", "num_lenders_total", "last_event_time", "changes"]

CHANGES = "loan_status_changes"
BASE = "loan_status_base"
TOTALS = "loan_status_totals"


# Tables --------------------------------------------------------------------------


def _batch_of(version: str) -> int:
    return int(version[1:].split("-", 1)[0])


def current_status_table(
    store: TableStore, up_to_batch: int | None = None, keys: DataFrame | None = None
) -> DataFrame | None:
    """Latest row per loan over the newest base and the change versions after it.

    ``up_to_batch`` limits the view to batches up to that id; ``keys`` (a
    one-column ``loan_id`` DataFrame) limits it to those loans before any
    shuffle. None when nothing has been written yet.
    """
    base = store.latest_version(BASE, keep=lambda v: up_to_batch is None or _batch_of(v) <= up_to_batch)
    start = _batch_of(base) if base else -1
    changes = store.committed_versions(
        CHANGES, keep=lambda v: start < _batch_of(v) and (up_to_batch is None or _batch_of(v) <= up_to_batch)
    )
    parts = []
    if base:
        parts.append(store.read(BASE, base))
    parts += [store.read(CHANGES, v) for v in changes]
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if keys is not None:
        rows = rows.join(keys, ["loan_id"], "left_semi")
    latest = rows.groupBy("loan_id").agg(F.max_by(F.struct(*STATUS_COLUMNS[1:]), F.col("batch_id")).alias("s"))
    return latest.select("loan_id", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS[1:]])


def _previous_totals(store: TableStore, batch_id: int) -> DataFrame | None:
    earlier = store.latest_version(TOTALS, keep=lambda v: _batch_of(v) < batch_id)
    return store.read(TOTALS, earlier) if earlier else None


def write_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Record one micro-batch of changed loans: changes, totals, and a base when due.

    The totals read the batch back from its committed changes version, so
    the micro-batch itself is computed once.
    """
    tag = f"b{batch_id}"
    stamp = f"{batch_id:015d}"
    if not store.exists(CHANGES, tag):
        rows = batch.select(*STATUS_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
        store.write(CHANGES, rows, tag=tag, stamp=stamp)
    if not store.exists(TOTALS, tag):
        changed = store.read(CHANGES, store.latest_version(CHANGES, tag))
        deltas = changed.select("status", F.lit(1).cast("bigint").alias("loans"))
        before = current_status_table(store, batch_id - 1, changed.select("loan_id"))
        if before is not None:
            deltas = deltas.unionByName(before.select("status", F.lit(-1).cast("bigint").alias("loans")))
        previous = _previous_totals(store, batch_id)
        if previous is not None:
            deltas = previous.unionByName(deltas)
        totals = deltas.groupBy("status").agg(F.sum("loans").cast("bigint").alias("loans"))
        store.write(TOTALS, totals.where(F.col("loans") > 0), tag=tag, stamp=stamp)
    if (batch_id + 1) % COMPACT_EVERY == 0 and not store.exists(BASE, tag):
        view = current_status_table(store, batch_id)
        store.write(BASE, view.withColumn("batch_id", F.lit(batch_id).cast("bigint")), tag=tag, stamp=stamp)
