"""Ingestion of loan CSV exports and their merge into the loan table.

The jobs parse the export lines once, store the classified records, and
derive from them the typed table and the quarantine, both stored next to
each other. Reports on the exports (per-file reconciliation, type check)
read the same classification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlab.operators import merge
from loanlab.plans import loans as lp
from loanlab.sources import loan_csv
from loanlab.sources.tables import TableStore, input_fingerprint, read_table

EXPORT_COLUMNS = [f.name.lower() for f in loan_csv.LOAN_EXPORT_SCHEMA.fields]


@dataclass
class IngestResult:
    records: DataFrame
    typed: DataFrame
    quarantine: DataFrame


def ingest_exports(store: TableStore, lines: DataFrame, tag: str) -> IngestResult:
    """Parse export lines, store records, typed rows and quarantine; return them.

    The classified records are written once and read back, so the record
    assembly (a chunked window pass and a grouping) runs once for all outputs.
    """
    records = store.materialize(
        "loan_csv_records", lambda: loan_csv.classify_records(loan_csv.assemble_records(lines)), tag
    )
    typed = store.materialize("loan_csv_typed", lambda: loan_csv.valid_rows(records), tag)
    quarantine = store.materialize("loan_csv_quarantine", lambda: loan_csv.quarantined_rows(records), tag)
    return IngestResult(records, typed, quarantine)


def _ingest(spark: SparkSession, tables_dir: str) -> tuple[TableStore, IngestResult]:
    store = TableStore.for_inputs(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/loan_csv_lines.parquet"])
    return store, ingest_exports(store, read_table(spark, tables_dir, "loan_csv_lines"), tag)


def ingest_loan_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the valid export records, with their file and first line."""
    return _ingest(spark, tables_dir)[1].typed


def loan_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records rejected by ingestion, with the reason and their text."""
    return _ingest(spark, tables_dir)[1].quarantine


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: physical lines, header, empty, valid and quarantined records.

    Reads the classified records stored by ingestion, so the report
    reconciles exactly the run whose outputs it describes.
    """
    return loan_csv.file_summary(_ingest(spark, tables_dir)[1].records)


def loan_csv_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expected export column: present in every header, empty and bad values."""
    return loan_csv.type_check(_ingest(spark, tables_dir)[1].records)


def clean_loans_from_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CLEAN built from the valid export records instead of the loan table.

    Runs ingestion (typed table and quarantine), applies the cleaning rules
    to the typed rows and stores the cleaned table.
    """
    store, result = _ingest(spark, tables_dir)
    tag = store.latest_version("loan_csv_typed").rsplit("-", 1)[-1]
    return store.materialize("clean_from_csv", lambda: lp.clean_projected(result.typed), tag)


def upsert_exports(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Merge export rows into a loan table holding the export columns.

    Per loan_id the export row with the greatest (source_file, source_line)
    wins and replaces every target row of that id; other ids are untouched.
    """
    latest = merge.latest_per_key(typed, "loan_id", ["source_file", "source_line"], EXPORT_COLUMNS)
    return merge.replace_by_key(target.select(*EXPORT_COLUMNS), latest, "loan_id")


def upsert_loans_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan table after merging the newest valid export row of each loan.

    The merged table is stored as a version tagged by its inputs, which
    readers see whole or not at all. Changed loans or exports give a fresh
    merge; unchanged ones read the stored version.
    """
    store, result = _ingest(spark, tables_dir)
    tag = input_fingerprint(spark, [f"{tables_dir}/{t}.parquet" for t in ("loans", "loan_csv_lines")])
    return store.materialize("loans_merged", lambda: upsert_exports(read_table(spark, tables_dir, "loans"), result.typed), tag)
