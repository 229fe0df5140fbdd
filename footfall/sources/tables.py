"""The raw input tables, read with explicit schemas.

Every job receives its inputs in this shape. Reading with a fixed schema skips
inference, keeps codes with leading zeros as text and lets the Parquet reader
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "visit_log": _schema(
        ("realip", S), ("realareacode", S), ("useragent", S), ("userid", S), ("timestamps", TS),
        ("fullurl", S), ("fullurlid", S), ("hostname", S), ("pagetitle", S), ("fullreferrer", S)),
    "visit_export": _schema(("export_no", L), ("file_name", S), ("content", T.BinaryType())),
    "shop_log": _schema(("seq", L), ("arrived", TS), ("line", S)),
    "ad_traffic": _schema(
        ("rank", L), ("dt", I), ("cookie", S), ("ip", S), ("idfa", S), ("imei", S), ("android", S),
        ("openudid", S), ("mac", S), ("timestamps", S), ("camp", S), ("creativeid", S), ("mobile_os", S),
        ("mobile_type", S), ("app_key_md5", S), ("app_name_md5", S), ("placementid", S), ("useragent", S),
        ("mediaid", S), ("os_type", S), ("born_time", S), ("label", S)),
    "user_messages": _schema(
        ("terminal_no", S), ("phone_no", S), ("sm_name", S), ("run_name", S), ("sm_code", S),
        ("owner_name", S), ("owner_code", S), ("run_time", TS), ("addressoj", S), ("estate_name", S),
        ("open_time", TS), ("force", S)),
    "user_events": _schema(
        ("phone_no", S), ("run_name", S), ("run_time", TS), ("owner_name", S), ("owner_code", S),
        ("open_time", TS), ("sm_name", S)),
    "bill_events": _schema(
        ("terminal_no", S), ("phone_no", S), ("fee_code", S), ("year_month", TS), ("owner_name", S),
        ("owner_code", S), ("sm_name", S), ("should_pay", D), ("favour_fee", D)),
    "order_index": _schema(
        ("phone_no", S), ("owner_name", S), ("optdate", TS), ("prodname", S), ("sm_name", S), ("offerid", S),
        ("offername", S), ("business_name", S), ("owner_code", S), ("prodprcid", S), ("prodprcname", S),
        ("effdate", TS), ("expdate", TS), ("orderdate", TS), ("cost", D), ("mode_time", S), ("prodstatus", S),
        ("run_name", S), ("orderno", S), ("offertype", I)),
    "media_index": _schema(
        ("terminal_no", S), ("phone_no", S), ("duration", L), ("station_name", S), ("origin_time", S),
        ("end_time", S), ("owner_code", S), ("owner_name", S), ("vod_cat_tags", S), ("resolution", S),
        ("audio_lang", S), ("region", S), ("res_name", S), ("res_type", I), ("vod_title", S),
        ("category_name", S), ("program_title", S), ("sm_name", S), ("first_show_time", S)),
}

SUBSCRIBER_TABLES = ("user_messages", "user_events", "bill_events", "order_index", "media_index")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table from ``source_dir`` (a folder of ``<name>.parquet`` files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))
