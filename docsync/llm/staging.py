"""Helpers the corpus operators share: staged tables and ASCII lower-casing."""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.session import new_work_dir


def staged(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage and keeps a result that several later steps read from being computed
    again; a lost executor costs only its running tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place_in_file(docs: DataFrame) -> Column:
    """A number for each row of a Parquet scan: its place in the file, counted from a hash of the path.

    Two rows share a number only if the hashes of two files, 62 bits wide, lie closer than a file has rows.
    """
    file = docs.metadataColumn("_metadata")
    return F.shiftrightunsigned(F.xxhash64(file["file_path"]), 2) + file["row_index"]


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of its own for each row, and the name of that new column.

    Ids may be null or repeated; the number tells such rows apart. Rows read straight from Parquet
    files are numbered by their place there, which stays the same however often they are read;
    others are written once, with their numbers.
    """
    row = "_row"
    while row.lower() in (c.lower() for c in docs.columns):
        row += "_"
    if docs._jdf.queryExecution().analyzed().children().isEmpty():  # a table as it is, without joins or filters
        try:
            return docs.withColumn(row, _place_in_file(docs)), row
        except AnalysisException:  # no Parquet files
            pass
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), "rows", "zstd"), row


def without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents of ``numbered`` whose number is not in ``dropped`` (one column), without the number.

    The dropped numbers are written first, so their size is known: as long as they are few enough to
    broadcast, no text is shuffled.
    """
    return rows.join(staged(dropped.toDF(row), "dropped"), row, "left_anti").drop(row)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take the faster ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
