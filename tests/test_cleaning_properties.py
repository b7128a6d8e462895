"""Cleaning and date-part functions against a plain statement of their rules,
on generated strings (made up for the test) full of spaces, tabs, no-break
spaces, null tokens and separators."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.cleaning import NOT_PROVIDED, Policy, clean_value
from starmart.functions.dates import month_to_quarter, split_part

PIECES = ["", " ", "  ", "\t", " ", "null", "NULL", "Null", "0", "12", ".", ",", "/",
          "05", "13", "2020", "a", "é"]
values = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=6).map("".join))


def expected_clean(v, policy):
    if v is None:
        return None
    t = v.strip(" ")
    if policy is Policy.NUMERIC:
        return ("0" if t in ("", "null") else t).replace(".", ",")
    return NOT_PROVIDED if t in ("", "null") else t


def expected_parts(v):
    if v is None:
        return None, None, None, "Unknown"
    parts = v.split("/")

    def get(i):
        return parts[i] if i < len(parts) else None

    month = get(1)
    quarter = {m: str((int(m) - 1) // 3 + 1) for m in
               ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12"]}
    return get(0), month, get(2), quarter.get(month, "Unknown")


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_cleaning_follows_the_rules_and_is_idempotent(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    out = df.select(
        "v",
        clean_value("v", Policy.TEXT).alias("text"),
        clean_value("v", Policy.NUMERIC).alias("num"),
    ).select(
        "v", "text", "num",
        clean_value("text", Policy.TEXT).alias("text2"),
        clean_value("num", Policy.NUMERIC).alias("num2"),
    ).collect()
    assert len(out) == len(batch)
    for r in out:
        assert r.text == expected_clean(r.v, Policy.TEXT)
        assert r.num == expected_clean(r.v, Policy.NUMERIC)
        assert (r.text2, r.num2) == (r.text, r.num)
        assert (r.v is None) == (r.text is None) == (r.num is None)


@settings(max_examples=5, deadline=None)
@given(st.lists(values, min_size=1, max_size=60))
def test_date_parts_split_without_parsing(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    out = df.select(
        "v", split_part("v", 0).alias("d"), split_part("v", 1).alias("m"),
        split_part("v", 2).alias("y"), month_to_quarter(split_part("v", 1)).alias("q"),
    ).collect()
    for r in out:
        assert (r.d, r.m, r.y, r.q) == expected_parts(r.v)
