"""Whole CSV exports against Python's own CSV reader."""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest

from footfall.plans import weblog
from footfall.sources.csv import visit_log_from_exports
from tests.oracle import normalise

HEADER = "realIP,realAreacode,userAgent,userID,timestamp,fullURL,fullURLId,hostname,pageTitle,fullReferrer\n"


def read(content: bytes) -> list[tuple]:
    rows = list(csv.reader(io.StringIO(content.decode("gbk"), newline="\n")))[1:]
    start = dt.datetime(1970, 1, 1)
    return [tuple(start + dt.timedelta(milliseconds=int(v)) if k == 4 else v or None for k, v in enumerate(r)) for r in rows]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_exports_are_read_as_by_a_csv_reader(spark, request, which):
    source_dir = request.getfixturevalue(which)
    files = pq.read_table(os.path.join(source_dir, "visit_export.parquet"))["content"].to_pylist()
    want = [row for content in files for row in read(content)]
    assert normalise(weblog.exported_visits(spark, source_dir).collect()) == normalise(want)
    assert want


def test_quotes_and_line_ends(spark):
    # Made-up records for the test.
    lines = ['1,,"a ""b"", c",u,1420070400123,"x\ny",9,h,"""",\n', '2,"",\\,u,1420070400123,x,9,h," t ",\n', "3,,,,,,,,,"]
    df = spark.createDataFrame([(bytearray((HEADER + "".join(lines)).encode("gbk")),), (bytearray(HEADER.encode()),), (None,)],
                               "content binary")
    got = sorted(visit_log_from_exports(df).collect())
    at = dt.datetime(2015, 1, 1, 0, 0, 0, 123000)
    assert [tuple(r) for r in got] == [("1", None, 'a "b", c', "u", at, "x\ny", "9", "h", '"', None),
                                       ("2", None, "\\", "u", at, "x", "9", "h", " t ", None), ("3", *[None] * 9)]
