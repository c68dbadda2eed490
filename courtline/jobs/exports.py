"""Exports for dashboard import: headered UTF-8 CSV written and read back with a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

TOP_LINEUPS_CSV = StructType(
    [
        StructField("lineup_hash", StringType(), True),
        StructField("team_id", LongType(), True),
        StructField("total_minutes", DoubleType(), True),
        StructField("lineup_names", StringType(), True),
    ]
)


def write_csv(rows: DataFrame, folder: str) -> None:
    """Headered UTF-8 CSV; fields with commas or quotes are quoted, empty text stays distinct from NULL.

    Spark's writer trims leading and trailing white space by default; that
    is switched off so that text reads back exactly as written.
    """
    (
        rows.write.option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


# Stand-in the reader gives a quoted empty field, so that empty text and NULL
# (an unquoted empty field) stay apart; mapped back to '' after reading.
_EMPTY = "\u0001"


def read_csv(spark, folder: str, schema: StructType) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("emptyValue", _EMPTY)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    cols = [
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def csv_roundtrip(rows: DataFrame, folder: str, schema: StructType = TOP_LINEUPS_CSV) -> DataFrame:
    """Write ``rows`` (the ``schema`` columns) as CSV into a new ``folder`` and return what reads back."""
    write_csv(rows.select(*[f.name for f in schema.fields]), folder)
    return read_csv(rows.sparkSession, folder, schema)
