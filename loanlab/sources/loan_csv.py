"""Loan CSV exports: from raw physical lines to typed rows and a quarantine.

The input holds one row per physical line (``file_name``, ``line_no``,
``line``). Parsing follows RFC 4180 and runs entirely in Spark SQL:

1. Lines lose one trailing carriage return; the first line of a file loses
   a leading byte-order mark.
2. A line starts a new record when the lines before it in its file hold an
   even number of double quotes (no quoted field is open). That count is a
   running count per file, computed in bounded chunks so one large file
   does not land in one task.
3. The lines of a record are joined with line feeds.
4. Fields are cut by a regular expression over quoted and plain fields;
   doubled quotes inside quoted fields become one quote.
5. Each record is classified: empty, header, valid, or quarantined with a
   reason ('field_count', 'missing_id' or 'bad_value').

Types come from the declared schema below; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


# Declared schema of a loan export record, in header order.
LOAN_EXPORT_SCHEMA = StructType(
    [
        StructField("LOAN_ID", LongType()),
        StructField("LOAN_NAME", StringType()),
        StructField("LOAN_AMOUNT", DoubleType()),
        StructField("FUNDED_AMOUNT", DoubleType()),
        StructField("STATUS", StringType()),
        StructField("SECTOR_NAME", StringType()),
        StructField("DESCRIPTION", StringType()),
        StructField("COUNTRY_CODE", StringType()),
        StructField("COUNTRY_NAME", StringType()),
        StructField("CURRENCY", StringType()),
        StructField("LENDER_TERM", DoubleType()),
        StructField("NUM_LENDERS_TOTAL", LongType()),
        StructField("BORROWER_GENDERS", StringType()),
        StructField("DISTRIBUTION_MODEL", StringType()),
        StructField("POSTED_TIME", TimestampType()),
    ]
)

# Text form of POSTED_TIME, e.g. 2016-03-04 10:11:12.000 +0000; exports are in UTC.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS Z"
_UTC = r" \+0000\z"

# Line numbers per chunk of the record assembly: the most lines one task holds.
DEFAULT_CHUNK = 1 << 16

# Column that identifies a loan; an empty value sends the record to quarantine.
EXPORT_ID_COLUMN = "LOAN_ID"

BOM = "\ufeff"

# One field: quoted (with "" for a quote) or plain. Possessive quantifiers
# keep the Java regex engine from backtracking over long descriptions.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_TOKEN = rf"(?:^|(?<=,))({_FIELD})"

# Plain decimal and integer forms accepted for numeric fields.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def header_text(schema: StructType = LOAN_EXPORT_SCHEMA) -> str:
    return ",".join(f.name for f in schema.fields)


def assemble_records(lines: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Join physical lines into records.

    Returns ``file_name``, ``line_no`` (the record's first physical line),
    ``record`` (its text) and ``line_count``.

    A line starts a record when the lines before it in the file hold an even
    number of quotes. Lines are cut into chunks of ``chunk_size`` line
    numbers, so no task ever holds more than one chunk:

    1. One window pass per chunk counts the quotes before each line within
       the chunk, and the record starts up to each line under both possible
       parities on entry to the chunk.
    2. Chunk summaries (a few numbers per chunk) get their entry parity and
       record offset from a window over the summaries only.
    3. Each line then knows whether it starts a record and its record
       number; lines are grouped by record and joined with line feeds.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    quotes = F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    cleaned = lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        F.floor(F.col("line_no") / F.lit(chunk_size)).alias("chunk"),
    ).withColumn("odd", (quotes % 2).cast("long"))

    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cleaned.withColumn("odd_before", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    local = local.withColumn("starts_even", F.sum((F.col("odd_before") == 0).cast("long")).over(upto)).withColumn(
        "starts_odd", F.sum((F.col("odd_before") == 1).cast("long")).over(upto)
    )

    summary = local.groupBy("file_name", "chunk").agg(
        (F.sum("odd") % 2).alias("chunk_odd"),
        F.max("starts_even").alias("chunk_starts_even"),
        F.max("starts_odd").alias("chunk_starts_odd"),
    )
    chunks = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("entry_odd", F.coalesce(F.sum("chunk_odd").over(chunks), F.lit(0)) % 2)
    summary = summary.withColumn(
        "chunk_starts", F.when(F.col("entry_odd") == 0, F.col("chunk_starts_even")).otherwise(F.col("chunk_starts_odd"))
    ).withColumn("offset", F.coalesce(F.sum("chunk_starts").over(chunks), F.lit(0)))

    placed = local.join(summary.select("file_name", "chunk", "entry_odd", "offset"), ["file_name", "chunk"], "inner")
    record_no = F.col("offset") + F.when(F.col("entry_odd") == 0, F.col("starts_even")).otherwise(F.col("starts_odd"))
    numbered = placed.select("file_name", "line_no", "text", record_no.alias("record_no"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    records = numbered.groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("line_no"), parts.alias("parts"), F.count(F.lit(1)).alias("line_count")
    )
    record = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    return records.select("file_name", "line_no", record.alias("record"), "line_count")


def split_fields(record: Column) -> Column:
    """Array of unquoted field texts, or NULL when the quoting is malformed."""
    raw = F.regexp_extract_all(record, F.lit(_TOKEN), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(record.rlike(_WELL_FORMED), unquoted)


def _converts(text: Column, data_type: DataType) -> Column:
    """True when a non-empty field text converts to ``data_type``."""
    if isinstance(data_type, LongType):
        return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()
    if isinstance(data_type, DoubleType):
        return (text == F.lit("NaN")) | text.rlike(_DECIMAL)
    if isinstance(data_type, TimestampType):
        return text.rlike(_UTC) & F.try_to_timestamp(text, F.lit(EXPORT_TIME_FORMAT)).isNotNull()
    return F.lit(True)


def _typed(text: Column, data_type: DataType) -> Column:
    """The field converted to ``data_type``; empty text is NULL."""
    value = F.when(text != F.lit(""), text)
    if isinstance(data_type, LongType):
        return value.try_cast("bigint")
    if isinstance(data_type, DoubleType):
        return value.try_cast("double")
    if isinstance(data_type, TimestampType):
        return F.when(value.rlike(_UTC), F.try_to_timestamp(value, F.lit(EXPORT_TIME_FORMAT)))
    return value


def classify_records(records: DataFrame, schema: StructType = LOAN_EXPORT_SCHEMA) -> DataFrame:
    """Add ``kind`` ('empty', 'header', 'valid', 'quarantined'), ``reason``,
    ``fields`` and one typed column per schema field, in lower case.
    """
    names = [f.name for f in schema.fields]
    fields = split_fields(F.col("record"))
    parsed = records.withColumn("fields", fields)
    field = [F.get(F.col("fields"), i) for i in range(len(names))]
    id_index = names.index(EXPORT_ID_COLUMN)
    all_convert = F.lit(True)
    for i, f in enumerate(schema.fields):
        all_convert = all_convert & ((field[i] == F.lit("")) | _converts(field[i], f.dataType))
    right_count = F.coalesce(F.size("fields") == F.lit(len(names)), F.lit(False))
    kind = (
        F.when(F.col("record") == F.lit(""), F.lit("empty"))
        .when(F.col("record") == F.lit(header_text(schema)), F.lit("header"))
        .when(right_count & (field[id_index] != F.lit("")) & all_convert, F.lit("valid"))
        .otherwise(F.lit("quarantined"))
    )
    reason = (
        F.when(kind != F.lit("quarantined"), F.lit(None).cast("string"))
        .when(~right_count, F.lit("field_count"))
        .when(field[id_index] == F.lit(""), F.lit("missing_id"))
        .otherwise(F.lit("bad_value"))
    )
    typed = [
        F.when(right_count, _typed(field[i], f.dataType)).alias(f.name.lower()) for i, f in enumerate(schema.fields)
    ]
    return parsed.select("file_name", "line_no", "record", "line_count", "fields", kind.alias("kind"), reason.alias("reason"), *typed)


def valid_rows(classified: DataFrame, schema: StructType = LOAN_EXPORT_SCHEMA) -> DataFrame:
    """Typed rows of the valid records with their source position."""
    cols = [f.name.lower() for f in schema.fields]
    return classified.where(F.col("kind") == "valid").select(
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), *cols
    )


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected records with their first line, reason and text."""
    return classified.where(F.col("kind") == "quarantined").select("file_name", "line_no", "reason", "record")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: physical lines and records by kind, in one aggregate.

    Every physical line belongs to exactly one record, so a file's line
    count is the sum of its records' line counts.
    """
    return classified.groupBy("file_name").agg(
        F.sum("line_count").cast("bigint").alias("physical_lines"),
        F.count_if(F.col("kind") == "header").cast("bigint").alias("header_records"),
        F.count_if(F.col("kind") == "empty").cast("bigint").alias("empty_records"),
        F.count_if(F.col("kind") == "valid").cast("bigint").alias("valid"),
        F.count_if(F.col("kind") == "quarantined").cast("bigint").alias("quarantined"),
    )


def type_check(classified: DataFrame, schema: StructType = LOAN_EXPORT_SCHEMA) -> DataFrame:
    """Per expected column: presence in every file's header, empty and bad values.

    Presence looks at the first record of each file. Counts cover the data
    records that have the expected number of fields. One aggregate per file
    (first record's fields and the counts), then one over the files; the
    result is unpivoted with ``stack``.
    """
    names = [f.name for f in schema.fields]
    data = F.col("kind").isin("valid", "quarantined") & F.coalesce(F.size("fields") == len(names), F.lit(False))
    per_file_aggs = [F.min_by(F.coalesce(F.col("fields"), F.array().cast("array<string>")), F.col("line_no")).alias("__header")]
    for i, f in enumerate(schema.fields):
        text = F.get(F.col("fields"), i)
        per_file_aggs.append(F.count_if(data & (text == F.lit(""))).alias(f"{f.name}__empty"))
        per_file_aggs.append(F.count_if(data & (text != F.lit("")) & ~_converts(text, f.dataType)).alias(f"{f.name}__bad"))
    per_file = classified.groupBy("file_name").agg(*per_file_aggs)
    totals = []
    for n in names:
        totals.append(F.coalesce(F.bool_and(F.array_contains("__header", n)), F.lit(False)).alias(f"{n}__present"))
        totals.append(F.coalesce(F.sum(f"{n}__empty"), F.lit(0)).cast("bigint").alias(f"{n}__empty"))
        totals.append(F.coalesce(F.sum(f"{n}__bad"), F.lit(0)).cast("bigint").alias(f"{n}__bad"))
    wide = per_file.agg(*totals)
    pieces = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', `{f.name}__present`, `{f.name}__empty`, `{f.name}__bad`"
        for f in schema.fields
    )
    return wide.selectExpr(
        f"stack({len(names)}, {pieces}) AS (column_name, expected_type, present, empty_values, bad_values)"
    )
