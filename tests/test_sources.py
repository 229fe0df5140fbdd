"""Readers and writers: GBK exports, catalog tables and replay-safe stream sinks."""

import os

import pandas as pd
from pyspark.sql import types as T
from footfall.sources.csv import read_gbk_visit_log


def test_gbk_export_round_trip(spark, tmp_path):
    # Made-up log rows for the test, with Chinese titles that need GBK.
    rows = pd.DataFrame({
        "realIP": ["1", "2", "3"], "fullURL": ["http://a/x_2.html", "http://a/y.html?q=1", ""],
        "fullURLId": ["107001", "101003", "1999001"], "pageTitle": ["婚姻法律咨询", "咨询发布成功", "法律快车-律师助手"]})
    path = os.path.join(tmp_path, "log.csv")
    rows.to_csv(path, index=False, encoding="gbk")
    got = read_gbk_visit_log(spark, path).orderBy("realip").collect()
    assert [r.pagetitle for r in got] == list(rows["pageTitle"])
    assert [r.fullurl for r in got] == ["http://a/x_2.html", "http://a/y.html?q=1", None]
    assert set(got[0].asDict()) == {"realip", "fullurl", "fullurlid", "pagetitle"}


def test_job_registry_runs_by_name(spark, small_dir):
    from footfall.jobs import JOBS
    assert all(callable(job) for job in JOBS.values()) and len(set(JOBS.values())) == len(JOBS)
    assert all((job.__doc__ or "").strip() for job in JOBS.values())
    assert JOBS["weblog_overview"](spark, small_dir).first()["n_rows"] > 0


def test_topic_records_become_message_rows(spark):
    import datetime as dt

    from footfall.plans.shop import parse_messages
    from footfall.sources.kafka import topic_messages
    # Made-up topic record for the test, shaped like the connector's output.
    line = "421565168403,Ann,30,woman,310142,1.50,415077,buy,1000001,a@x.example,2019-08-07"
    records = spark.createDataFrame([(7, dt.datetime(2019, 8, 7, 9, 0), bytearray(line.encode("utf-8")))],
                                    "offset long, timestamp timestamp, value binary")
    messages = topic_messages(records)
    assert messages.columns == ["seq", "arrived", "line"]
    assert [r.line for r in messages.collect()] == [line]
    assert parse_messages(messages).first()["tel"] == "1000001"


def test_command_line_writes_a_job_result(spark, small_dir, tmp_path):
    from footfall.__main__ import main
    out = os.path.join(tmp_path, "overview")
    assert main(["weblog_overview", small_dir, "--output", out, "--master", "local[2]", "--shuffle-partitions",
                 spark.conf.get("spark.sql.shuffle.partitions")]) == 0
    assert spark.read.parquet(out).first()["n_rows"] > 0
