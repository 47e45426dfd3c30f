"""Writing report tables as CSV files with a header."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row into the new folder ``path``.

    The folder must not exist yet; nothing is overwritten or deleted. Spaces
    and tabs around values are kept. NULL is an empty field and an empty text
    a quoted one, which ``read_csv`` tells apart.
    """
    writer = df.write.mode("errorifexists").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None, infer_types: bool = True, **options) -> DataFrame:
    """Read CSV with a header.

    A given ``schema`` is used as declared; without one, types are inferred
    (an extra pass over the files) unless ``infer_types`` is False, which
    reads every column as text.
    """
    # Any mark but the empty text keeps quoted empty fields apart from missing ones.
    reader = spark.read.option("header", True).option("escape", '"').option("nullValue", "\\N")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer_types).csv(path)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write the rows of ``df``, a report of limited size, as the CSV file ``path``, in place of an earlier one.

    The rows go to a new folder beside the file first, and that folder is removed
    again, so a failing report leaves the earlier file as it was.
    """
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    made = f"{path}-{uuid.uuid4().hex}"
    export_csv(df.coalesce(1), made)
    folder, target = jvm.org.apache.hadoop.fs.Path(made), jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    part = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{made}/part-*"))[0].getPath()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, target, False, True, conf)
    fs.delete(folder, True)
