"""The raw probe report: one document per report, every leaf a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGHTING_STRUCT = T.StructType([
    T.StructField("mac", T.StringType()),
    T.StructField("rssi", T.StringType()),
    T.StructField("range", T.StringType()),
    T.StructField("ds", T.StringType()),
    T.StructField("router", T.StringType()),
    T.StructField("tc", T.StringType()),
    T.StructField("tmac", T.StringType()),
])

# Fields of a report as the probe sends it.
REPORT_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("mmac", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("wssid", T.StringType()),
    T.StructField("wmac", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("addr", T.StringType()),
    T.StructField("data", T.ArrayType(SIGHTING_STRUCT)),
])

# A stored report: the collector's arrival number and time, then the report.
STORED_REPORT = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("ingest_ts", T.TimestampType())]
    + list(REPORT_FIELDS.fields)
)

REPORT_COLUMNS = [f.name for f in REPORT_FIELDS.fields]


def read_stored_reports(spark: SparkSession, path: str) -> DataFrame:
    """Stored reports from Parquet, with the fixed schema enforced."""
    return spark.read.schema(STORED_REPORT).parquet(path)


def is_one_object(text: Column) -> Column:
    """True if a text is one JSON object and nothing else.

    A parser stops at the end of the first value and accepts whatever follows. Anything after the object would
    have to close both a list and an object put around it, which no text can do.
    """
    alone_in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone_in_object = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(F.ltrim(text).startswith("{") & alone_in_list & alone_in_object, F.lit(False))


def parse_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reports, unreadable)`` of text lines in ``value``, which should be one JSON object each.

    Lines that aren't are in the second frame, as ``line``. Missing keys are null, unknown keys are ignored.
    """
    schema = T.StructType([*STORED_REPORT.fields, T.StructField("_corrupt", T.StringType())])
    report = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = lines.select(F.col("value").alias("line"), report.alias("r"))
    readable = is_one_object(F.col("line")) & F.col("r").isNotNull() & F.col("r._corrupt").isNull()
    return parsed.where(readable).select(*[f"r.{c}" for c in STORED_REPORT.names]), parsed.where(~readable).select("line")


def read_report_lines(spark: SparkSession, path: str, stream: bool = False) -> tuple[DataFrame, DataFrame]:
    """Reports and unreadable lines of a folder of text files with one JSON object a line, as tables or as streams."""
    return parse_report_lines((spark.readStream if stream else spark.read).text(path))
