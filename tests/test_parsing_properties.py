"""Id-list and ad-line parsing agree with a plain Python reading of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopbeat.functions import has_bad_element, id_list
from shopbeat.operators import ads

from .helpers import ad_log

INT = re.compile(r"[+-]?[0-9]+")


def fits_long(value):
    return -2**63 <= value < 2**63


def python_ids(text):
    if text is None:
        return []
    ids = [int(e.strip(" ")) for e in text.split(",") if INT.fullmatch(e.strip(" "))]
    return [i for i in ids if fits_long(i)]


def python_bad(text):
    return text is not None and any(not INT.fullmatch(e.strip(" ")) for e in text.split(","))


def python_line(line):
    if line is None:
        return None
    fields = line.split(" ")
    if len(fields) < 5 or not all(INT.fullmatch(fields[i]) for i in (0, 3, 4)):
        return None
    if abs(int(fields[0])) > 9_223_372_036_854_775 or not all(fits_long(int(fields[i])) for i in (3, 4)):
        return None
    return (int(fields[0]), fields[1], fields[2], int(fields[3]), int(fields[4]))


lists = st.one_of(st.none(), st.text(alphabet="0123456789, x+-\n", max_size=44))
lines = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 ab+-x\r\n", max_size=30),
    st.builds(lambda user, end: f"5 a b {user} 2{end}", st.integers(-2**64, 2**64), st.sampled_from(["", "\n", "\r", " x\ny"])),
    st.builds(lambda n, rest: f"{n} {rest}", st.integers(-10**18 + 1, 10**18 - 1), st.sampled_from(["a b 1 2", "a b 1", "a  b 1 2"])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(lists, min_size=1, max_size=60))
def test_id_lists_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: (r["ids"], r["bad"]) for r in df.select("i", id_list("s").alias("ids"),
                                                          has_bad_element("s").alias("bad")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == python_ids(t), t
        assert bool(got[i][1]) == python_bad(t), t


@settings(max_examples=5, deadline=None)
@given(st.lists(lines, min_size=1, max_size=60))
def test_ad_lines_match_python(spark, texts):
    # as a number, since Python has no years past 9999
    parsed = ads.parse_ad_log(ad_log(spark, *texts)).withColumn("event_time", F.unix_millis("event_time")).collect()
    by_offset = {r["log_offset"]: r for r in parsed}
    for i, t in enumerate(texts):
        row = by_offset[i]
        expected = python_line(t)
        if expected is None:
            assert row["is_bad"], t
        else:
            assert not row["is_bad"], t
            millis = row["event_time"]
            assert (row["area"], row["city"], row["user_id"], row["ad_id"]) == expected[1:], t
            assert millis is None or abs(millis - expected[0]) < 1000, t
