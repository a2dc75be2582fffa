"""Column functions: trimming, URLs, integers, timestamps, camel case, JSON and CSV lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recordsmith.functions.columns import (camel_case, iso_timestamp, json_line_is_object,
                                           leading_int, location_label, trim_text)
from recordsmith.functions.urls import resolve

BASE = "https://h.example/v/S.aspx"


@pytest.mark.parametrize("href,want", [
    ("D.aspx?i=1", "https://h.example/D.aspx?i=1"),
    ("../a b", "https://h.example/a%20b"),
    ("//O.example:443/x", "https://o.example/x"),
    ("", "https://h.example/"),
    (None, None),
    ("https://X.example:80/p", "https://x.example:80/p"),
    ("javascript:__doPostBack('a','')", "javascript:__doPostBack('a','')"),
])
def test_resolve_against_origin(href, want):
    assert resolve(href, BASE) == want


def test_resolve_url_column(spark):
    from recordsmith.functions.columns import resolve_url
    df = spark.createDataFrame([("D.aspx?i=1", BASE), (None, BASE)], "href string, url string")
    got = [r[0] for r in df.select(resolve_url(F.col("href"), F.col("url"))).collect()]
    assert got == ["https://h.example/D.aspx?i=1", None]


def test_scalar_columns(spark):
    df = spark.createDataFrame([("12",), ("3rd",), ("-4",), ("1.9",), ("...",), ("",), (" 7 ",)], "t string")
    got = [r[0] for r in df.select(leading_int(F.col("t"))).collect()]
    assert got == [12, 3, -4, 1, None, None, 7]

    names = spark.createDataFrame([("full_name",), ("a__b",), ("_id",), ("a_b_c",), ("x_1",), ("a_B",)], "n string")
    assert [r[0] for r in names.select(camel_case(F.col("n"))).collect()] == [
        "fullName", "a_B", "Id", "aBC", "x_1", "a_B"]

    text = spark.createDataFrame([("﻿\tActive\xa0\n",)], "t string")
    assert text.select(trim_text(F.col("t"))).first()[0] == "Active"

    loc = spark.createDataFrame([("A", "B"), (None, None), ("", "ZZ")], "c string, s string")
    assert [r[0] for r in loc.select(location_label(F.col("c"), F.col("s"))).collect()] == [
        "A, B", ", ", ", ZZ"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_iso_timestamp_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime.fromtimestamp(1700000000.123999, dt.timezone.utc)
        df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
        got = [r[0] for r in df.select(iso_timestamp(F.col("t"))).collect()]
        assert got == ["2023-11-14T22:13:20.123Z", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_json_line_is_object(spark):
    lines = ['{"a":1}', '{"a":1}  ', ' {"a":1}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[1]', '5',
             '{"a":', '', '{"a":1} x', '{"a":1}}', "{'a':1}", '{"a":1}]',
             '{"a":1},0]', '{"a":1,"a":2}']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(json_line_is_object(F.col("l"))).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False, False, False,
                   False, False, True]


def test_urls_keep_queries_and_fragments_apart():
    from recordsmith.functions.urls import resolve
    page = "https://reg.example/a/"
    assert resolve("D.aspx#a?b", page) == "https://reg.example/D.aspx#a?b"
    assert resolve("a\\b?q=c\\d", page) == "https://reg.example/a/b?q=c\\d"
