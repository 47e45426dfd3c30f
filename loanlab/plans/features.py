"""Category encoding: index, one-hot encode and assemble the feature vector.

Every text column becomes a block of one-hot positions. Labels are numbered
by descending row count, ties by label in ascending binary order; NULL and
labels not seen when fitting map to an extra index ``k`` whose block is all
zeros (``handleInvalid='keep'`` with ``dropLast=True``). Fitting is one
MLlib ``Pipeline``: the indexer counts all columns in one distributed pass
and brings only the vocabularies to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loanlab.operators.cleaning import columns_of_type, drop_columns
from loanlab.plans import preset


def category_columns(df: DataFrame) -> list[str]:
    """Text columns of ``df`` other than identifiers, in schema order."""
    return columns_of_type(drop_columns(df, preset.NON_FEATURE_COLUMNS), "string")


def encoding_pipeline(categories: Sequence[str]) -> Pipeline:
    """Index, one-hot encode and assemble ``categories`` into ``features``.

    Labels are indexed with a ``=`` in front, because the encoder has no name
    for an empty one; the marked copies stay as columns ``__<category>``.
    """
    marked = ", ".join(f"concat('=', `{c}`) AS `__{c}`" for c in categories)
    marker = SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"__{c}" for c in categories],
        outputCols=[f"{c}_index" for c in categories],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in categories],
        outputCols=[f"{c}_encoded" for c in categories],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_encoded" for c in categories], outputCol="features"
    )
    return Pipeline(stages=[marker, indexer, encoder, assembler])


def fit_encoding(fit_on: DataFrame, categories: Sequence[str] | None = None) -> PipelineModel:
    """Fit the encoding on ``fit_on`` (e.g. all rows, or training rows only)."""
    categories = list(categories) if categories is not None else category_columns(fit_on)
    return encoding_pipeline(categories).fit(fit_on)


def vector_columns_as_arrays(df: DataFrame) -> DataFrame:
    """Replace ML vector columns with ``array<double>`` columns of the same name."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, VectorUDT):
            out.append(vector_to_array(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def model_ready_columns(df: DataFrame, categories: Sequence[str]) -> list[str]:
    """Loan columns, then the index, encoded and feature columns."""
    loan_cols = [c for c in drop_columns(df, preset.NON_FEATURE_COLUMNS).columns]
    return (
        loan_cols
        + [f"{c}_index" for c in categories]
        + [f"{c}_encoded" for c in categories]
        + ["features"]
    )


def empty_model_ready(rows: DataFrame, categories: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """A model-ready table with no rows, for input with nothing to fit on.

    MLlib's one-hot encoder cannot be fitted without labels; with no rows
    there is nothing to encode, and this gives the same columns and types.
    """
    fields = [rows.schema[c] for c in list(keep) + [c for c in drop_columns(rows, preset.NON_FEATURE_COLUMNS).columns]]
    fields += [StructField(f"{c}_index", DoubleType()) for c in categories]
    fields += [StructField(f"{c}_encoded", VectorUDT()) for c in categories]
    fields.append(StructField("features", VectorUDT()))
    return rows.sparkSession.createDataFrame([], StructType(fields))


def vocabulary(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Label-to-index table of each category column, as the indexer numbers it.

    One pass: every (column, value) pair is counted in a single grouped
    aggregate, then numbered within its column by a window over the
    vocabulary rows only.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in categories)
    long = df.selectExpr(f"stack({len(categories)}, {pairs}) AS (column_name, label)")
    counts = long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))
