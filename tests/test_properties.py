"""Property tests: decoding random records agrees with a plain-Python statement of the rules.

All records here are generated for the tests.
"""

from __future__ import annotations

import datetime
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.functions.values import day_from_text, demand_value
from gridcast.sources import feeds

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
MISSING = object()


def expected_value(v):
    if v is MISSING or v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return None


def expected_day(text):
    if not isinstance(text, str) or not DAY.match(text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12),
    st.from_regex(DECIMAL, fullmatch=True),
    st.sampled_from(["NaN", "nan", "", " 12", "12 ", "1e3", "+", "-.5", "0x10", "∞"]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
    st.just(MISSING),
)

days = st.one_of(
    st.dates(min_value=datetime.date(1000, 1, 1), max_value=datetime.date(9999, 12, 31)).map(str),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.sampled_from(["2024-01", "2024-02-30", "2024-1-05", "20240105", " 2024-01-05", ""]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
)


def _records_frame(spark, vals, texts):
    recs = []
    for v, d in zip(vals, texts):
        rec = {"period": d}
        if v is not MISSING:
            rec["value"] = v
        recs.append(rec)
    body = json.dumps({"response": {"data": recs}})
    return spark.createDataFrame([(body,)], "body string").select(F.try_parse_json("body").alias("doc"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, days), min_size=1, max_size=60))
def test_value_and_day_parsing_follow_the_rules(spark, pairs):
    vals = [p[0] for p in pairs]
    texts = [p[1] for p in pairs]
    doc = _records_frame(spark, vals, texts)
    rows = (
        doc.select(F.posexplode(F.variant_get("doc", "$.response.data", "array<variant>")).alias("pos", "r"))
        .select(
            "pos",
            demand_value(feeds.field("r", "value")).alias("value"),
            day_from_text(feeds.text_field("r", "period")).alias("period"),
        )
        .orderBy("pos")
        .collect()
    )
    assert len(rows) == len(pairs)
    for r, v, d in zip(rows, vals, texts):
        want = expected_value(v)
        if want is None:
            assert r.value is None, (v, r.value)
        else:
            assert r.value is not None and math.isclose(r.value, want, rel_tol=1e-12, abs_tol=1e-12), (v, r.value)
        assert r.period == expected_day(d), (d, r.period)
