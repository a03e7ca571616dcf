"""Dates in text: the first fitting format of a list, calendar days only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import parse_date

FORMATS = ["MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd"]


def test_texts_are_read_without_a_pattern_parser(spark):
    # Made-up texts for the test.
    texts = {"03-04-2023": "2023-03-04", "25-12-2023": "2023-12-25", "2024-02-29": "2024-02-29",
             "\t 12-31-2022 \r\n": "2022-12-31", "02-30-2022": None, "02-29-2023": None, "13-13-2023": None,
             "00-10-2023": None, "01-01-0000": "0000-01-01", "1-2-2023": None, "01-02-2023x": None, "01-02-2023\u0085": None,
             "١0-02-2023": None, "01/02/2023": None, "TBC": None, "": None, None: None}
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t", FORMATS).cast("string").alias("day"))
    assert {r["t"]: r["day"] for r in parsed.collect()} == texts
    assert "gettimestamp" not in parsed._jdf.queryExecution().toString().lower()


def test_other_patterns_are_still_parsed(spark):
    day = spark.range(1).select(parse_date(F.lit("20230405"), ["yyyyMMdd"]).alias("day")).first()["day"]
    assert day == dt.date(2023, 4, 5)
