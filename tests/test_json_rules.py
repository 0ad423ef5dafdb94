"""JSON text rules: re-serialisation, classes, targeting and feed field parsing (made-up values)."""

import pytest
from pyspark.sql import functions as F

from placement_analytics.functions.json import (
    counter_or_zero,
    double_or_null,
    integral_or_null,
    json_class,
    json_is_blank,
    json_text,
    json_value,
    member,
    scalar_text,
)
from placement_analytics.functions.dates import utc_text
from placement_analytics.operators.feed import feed_load
from placement_analytics.operators.inventory import targeting_type

CASES = [
    # text, J(text), class
    (None, "null", "sql_null"),
    ("null", "null", "json_null"),
    (" null ", "null", "json_null"),
    ("[]", "[]", "empty_array"),
    ("[ ]", "[]", "empty_array"),
    ("{}", "{}", "other"),
    ('""', '""', "other"),
    ("[1] x", "null", "malformed"),
    ("1, 2", "null", "malformed"),
    ("[]]", "null", "malformed"),
    ("1],[2", "null", "malformed"),
    ("1}", "null", "malformed"),
    ('["P"]] junk', "null", "malformed"),
    ("", "null", "malformed"),
    ('["DEPRECATED"', "null", "malformed"),
    ("{'a':1}", "null", "malformed"),
    ('{"z": "b", "a": [1, 2]}', '{"z":"b","a":[1,2]}', "other"),
    ('[ {"page" : "ML_MAIN_SLIDER_HIGH"} ]', '[{"page":"ML_MAIN_SLIDER_HIGH"}]', "other"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "x string")
    return {r.x: (r.j, r.k, r.blank) for r in df.select("x", json_text("x").alias("j"), json_class("x").alias("k"), json_is_blank("x").alias("blank")).collect()}


@pytest.mark.parametrize("text,expected,kind", CASES)
def test_reserialisation_and_class(classified, text, expected, kind):
    j, k, blank = classified[text]
    assert j == expected
    assert k == kind
    assert blank == (expected in ("null", "[]", ""))


def test_member_order_is_kept_so_the_first_level_wins(spark):
    df = spark.createDataFrame([('{"z":"ML_MAIN_SLIDER_HIGH","a":"ML_MAIN_SLIDER_PRIMARY"}',)], "x string")
    level = df.select(F.regexp_extract(json_text("x"), "ML_MAIN_SLIDER_(PRIMARY|HIGH|MEDIUM)", 1)).first()[0]
    assert level == "HIGH"


def test_targeting_labels(spark):
    rows = [
        ("null", None, None, None, "segmented_dmp"),
        ("[]", None, None, None, "segmented_dmp"),
        (None, "{}", None, None, "segmented_audience"),
        (None, '""', None, None, "segmented_audience"),
        (None, "[ ]", '["x"]', None, "segmented_context"),
        (None, "null", "[]", '{"r":1}', "segmented_geo"),
        (None, "not json", "[ ]", "null", "ros"),
        (None, None, None, None, "ros"),
    ]
    df = spark.createDataFrame(rows, "audience_dmp string, audience string, context string, geolocation string, want string")
    got = df.select(targeting_type().alias("t"), "want").collect()
    assert [r.t for r in got] == [r.want for r in got]


def test_feed_field_parsing(spark):
    values = [
        # made-up record values: (json value, counter, ctr, integral id)
        ("12", 12, 12.0, 12),
        ("3.7", 3, 3.7, None),
        ("-3.7", -3, -3.7, None),
        ('" 41 "', 41, 41.0, None),
        ('"n/a"', 0, None, None),
        ('""', 0, None, None),
        ("null", 0, None, None),
        ('"NaN"', 0, None, None),
        ("true", 0, None, None),
        ('"1.5d"', 0, None, None),
        ("5.0", 5, 5.0, 5),
    ]
    df = spark.createDataFrame([(f'{{"v": {v[0]}}}',) for v in values], "x string")
    v = member(json_value("x"), "v")
    got = df.select(counter_or_zero(v).alias("n"), double_or_null(v).alias("d"), integral_or_null(v).alias("i")).collect()
    assert [(r.n, r.d, r.i) for r in got] == [(c[1], c[2], c[3]) for c in values]
    missing = spark.createDataFrame([("{}",)], "x string").select(counter_or_zero(member(json_value("x"), "v"))).first()[0]
    assert missing == 0


def test_slider_level_on_raw_text_agrees_with_the_reserialised_text(spark):
    from placement_analytics.operators.inventory import loose_slider_match, slider_level, strict_slider_match

    rows = [
        # pages text (made up), expected level or None, loose match
        ('[{"page":"ML_MAIN_SLIDER_HIGH"}]', "HIGH", True),
        ('[ {"page" : "ML_MAIN_SLIDER_MEDIUM"} ]', "MEDIUM", True),
        ('[{"page":"ML\\u005fMAIN_SLIDER_PRIMARY"}]', "PRIMARY", True),
        ('[{"page":"ML_MAIN_SLIDER_HIGH"}', None, False),
        ('{"z":"ML_MAIN_SLIDER_MEDIUM","a":"ML_MAIN_SLIDER_PRIMARY"}', "MEDIUM", True),
        ('[{"page":"ML_MAIN-SLIDER_HIGH"}]', None, True),
        ('[{"page":"ml_main_slider_high"}]', None, False),
        ('"ML_MAIN_SLIDER_PRIMARY_V2"', "PRIMARY", True),
        ("ML_MAIN_SLIDER_HIGH", None, False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "pages string")
    got = df.select(
        F.when(strict_slider_match(), slider_level()).alias("level"), loose_slider_match().alias("loose")
    ).collect()
    assert [(g.level, g.loose) for g in got] == [(r[1], r[2]) for r in rows]


def test_repeated_members_are_valid_in_loaded_tables(spark, scratch):
    """Reading a table is enough for its JSON columns to allow a member name twice."""
    from placement_analytics.sources.tables import read_table

    rows = [(1, None, '{"data": [{"li": 1, "li": 2}, {"li": 3}]}')]
    spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, body string").write.parquet(f"{scratch}/feed_snapshot.parquet")
    table = read_table(spark, scratch, "feed_snapshot")
    assert [r.li for r in feed_load(table).orderBy("record_index").collect()] == [2, 3]


def test_the_last_representable_instant_prints_unchanged(spark):
    last = spark.sql("SELECT TIMESTAMP '9999-12-31 23:59:59.999999' AS t").select(utc_text(F.col("t")))
    assert last.first()[0] == "9999-12-31 23:59:59.999999"


def test_scalars_as_text(spark):
    texts = {'{"a":1.0}': "1", '{"a":1e3}': "1000.0", '{"a":2.50}': "2.5", '{"a":12}': "12", '{"a":"1.0"}': "1.0", '{"a":[1]}': None, '{"a":null}': None, "{}": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = frame.select("t", scalar_text(member(json_value("t"), "a")).alias("text")).collect()
    assert {r.t: r.text for r in found} == texts
