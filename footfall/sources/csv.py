"""Raw CSV exports, including ones encoded in GBK (common for Chinese-language site logs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.parse import parse_long

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"
LEGACY_CODING_ERRORS = "spark.sql.legacy.codingErrorAction"
# Column spellings of the raw web-log export and the names the jobs use.
VISIT_LOG_EXPORT_NAMES = {"realIP": "realip", "fullURL": "fullurl", "fullURLId": "fullurlid", "pageTitle": "pagetitle"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, encoding: str = "UTF-8",
             rename: dict[str, str] | None = None) -> DataFrame:
    """A CSV file or folder with a header row.

    With a ``schema`` every column is read as declared (no inference pass);
    without one every column is text. Charsets outside Spark's default list,
    such as GBK, need the legacy charset switch, which is turned on here.
    """
    if encoding.upper().replace("-", "") not in {"UTF8", "USASCII", "ISO88591", "UTF16", "UTF16BE", "UTF16LE",
                                                 "UTF32"}:
        spark.conf.set(LEGACY_CHARSETS, "true")
    reader = spark.read.option("header", "true").option("encoding", encoding).option("multiLine", "false")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    for old, new in (rename or {}).items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


#: Unicode noncharacters, which no decoded text holds: they stand for the commas and line breaks that divide fields.
FIELD_END, RECORD_END = "\uFDD0", "\uFDD1"


def csv_records(text: Column) -> Column:
    """Records of a whole CSV text, each an array of its fields; an empty last line is no record.

    Cut at double quotes, every second piece is quoted text. The commas and line breaks of the other pieces divide
    fields and records; an empty piece between two quoted ones is a doubled quote, which stands for itself.
    """
    pieces = F.split(text, '"', -1)

    def unquoted(piece: Column, i: Column) -> Column:
        doubled = (piece == "") & (i > 0) & (i < F.size(pieces) - 1)
        return F.when(i % 2 == 1, piece).when(doubled, '"').otherwise(F.translate(piece, ",\n", FIELD_END + RECORD_END))

    records = F.split(F.array_join(F.transform(pieces, unquoted), ""), RECORD_END, -1)
    return F.transform(F.filter(records, lambda r: r != ""), lambda r: F.split(r, FIELD_END, -1))


def decode_text(files: DataFrame, column: str, encoding: str) -> DataFrame:
    """``files`` with binary ``column`` as text; bytes that aren't valid become replacement characters.

    Charsets outside Spark's default list need two switches while the expression is made; they are set back after.
    """
    conf, before = files.sparkSession.conf, {}
    for key in (LEGACY_CHARSETS, LEGACY_CODING_ERRORS):
        before[key] = conf.get(key)
        conf.set(key, "true")
    try:
        return files.withColumn(column, F.decode(column, encoding))
    finally:
        for key, value in before.items():
            conf.set(key, value)


def visit_log_from_exports(files: DataFrame) -> DataFrame:
    """Visit-log rows from whole export files in GBK (binary column ``content``), fields found by the header's names.

    Empty fields are NULL. A file with only a header gives no rows.
    """
    parsed = decode_text(files.select("content"), "content", "GBK").select(csv_records(F.col("content")).alias("records"))
    rows = (parsed.select(F.get("records", F.lit(0)).alias("header"), F.explode(F.slice("records", 2, F.greatest(F.size("records"), F.lit(1)))).alias("r")))

    def field(name: str) -> Column:
        return F.nullif(F.get("r", F.array_position("header", F.lit(name)).cast("int") - 1), F.lit(""))

    names = ("realIP", "realAreacode", "userAgent", "userID", "timestamp", "fullURL", "fullURLId", "hostname", "pageTitle",
             "fullReferrer")
    return rows.select(*(F.timestamp_millis(parse_long(field(n))).alias("timestamps") if n == "timestamp"
                         else field(n).alias(n.lower()) for n in names))


def read_gbk_visit_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw web-log export: GBK text with the export's column spellings, returned with the job names."""
    return read_csv(spark, path, encoding="GBK", rename=VISIT_LOG_EXPORT_NAMES)
