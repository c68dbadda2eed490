"""Loading records delivered as JSON or CSV text: typed rows for good ones, a quarantine for the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.session import open_partitions

TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Quotes inside text are doubled, white space is kept, and only "" is an empty text: nothing at all is NULL.
CSV_FORMAT = TIMESTAMPS | {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_NO_TEXT = "\x00"  # what the CSV parser puts where a field has no characters
_MALFORMED = "_malformed"


def load_text_records(deliveries: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Write delivered records to the new folder ``target`` and return them as read from there.

    ``deliveries`` has ``format`` ('json' or 'csv'), ``game_id`` and ``record``,
    the text of one record with the fields of ``schema``.  The folder holds
    good records as typed rows under ``outcome=loaded`` and malformed ones,
    with their raw text, under ``outcome=quarantined``.  A record is malformed
    if it is missing, breaks off, or has a value that does not fit its type.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + f", {_MALFORMED} string"
    keep = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _MALFORMED}
    as_json = F.from_json("record", fields, TIMESTAMPS | keep)
    as_csv = F.from_csv("record", fields, CSV_FORMAT | keep | {"nullValue": _NO_TEXT})
    parsed = deliveries.withColumn("row", F.when(F.col("format") == "json", as_json).when(F.col("format") == "csv", as_csv))
    bad = F.col("row").isNull() | F.col(f"row.{_MALFORMED}").isNotNull()
    settled = parsed.select(
        "format",
        "game_id",
        F.when(bad, F.col("record")).alias("raw_record"),
        F.when(~bad, F.struct(*(F.col("row")[f.name].alias(f.name) for f in schema))).alias("row"),
        F.when(bad, "quarantined").otherwise("loaded").alias("outcome"),
    )
    spark = deliveries.sparkSession
    with open_partitions(spark, 2):
        settled.write.partitionBy("outcome").parquet(target)
    return spark.read.schema(settled.schema).parquet(target)


def delivery_report(records: DataFrame) -> DataFrame:
    """Per format and game how many records came, were loaded and were quarantined, and the points made in good ones."""
    made = F.when(F.col("row.shotResult") == "Made", F.col("row.shotValue"))
    return records.groupBy("format", "game_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("outcome") == "loaded").alias("n_loaded"),
        F.count_if(F.col("outcome") == "quarantined").alias("n_quarantined"),
        F.coalesce(F.sum(made), F.lit(0)).cast("long").alias("made_points"),
    )
