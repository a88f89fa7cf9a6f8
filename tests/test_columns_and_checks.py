"""Column functions and integrity checks on small hand-built rows,
including rows that must be flagged."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import columns as C
from starmart.operators.checks import (bound_violations, check_foreign_key, check_primary_key,
                                       check_unique)

D = decimal.Decimal
HEX = "0123456789abcdef0123456789abcdef"
CANON = "01234567-89ab-cdef-0123-456789abcdef"


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(col(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw", [HEX, HEX.upper(), CANON, CANON.upper(), "{" + CANON + "}",
                                 "urn:uuid:" + CANON, "URN:UUID:" + HEX])
def test_canonical_uuid_accepts_every_written_form(spark, raw):
    assert one(spark, C.canonical_uuid, raw) == CANON
    assert one(spark, C.canonical_uuid, one(spark, C.canonical_uuid, raw)) == CANON


@pytest.mark.parametrize("raw", ["xyz", HEX[:-1], HEX + "0", "x-" + HEX[:12], "", "g" * 32])
def test_canonical_uuid_rejects_malformed(spark, raw):
    assert one(spark, C.canonical_uuid, raw) is None


def test_strict_uuid_raises_naming_the_value(spark):
    with pytest.raises(Exception, match="xyz"):
        one(spark, lambda c: C.canonical_uuid_strict(c, "order_id"), "xyz")


@pytest.mark.parametrize("text,expected", [("4", 4), ("4.0", 4), ("4.7", 4), ("-1.5", -1), ("nan", None),
                                           ("NaN", None), (None, None), ("abc", None), ("", None)])
def test_score_number(spark, text, expected):
    assert one(spark, C.score_number, text) == expected


@pytest.mark.parametrize("text,ok", [("2017-10-02 10:56:33", True), ("2017-02-30 10:00:00", False),
                                     ("02/10/2017 10:56", False), ("2017-10-02", False),
                                     ("2017-10-02T10:56:33", False), ("junk", False)])
def test_parse_timestamp_accepts_only_the_plain_form(spark, text, ok):
    got = one(spark, C.parse_timestamp, text)
    assert (got is not None) == ok
    if not ok:
        with pytest.raises(Exception):
            one(spark, lambda c: C.parse_timestamp_strict(c, "purchase time"), text)


def test_wall_clock_fields_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(datetime.datetime(2017, 10, 15, 0, 30, 0),)], "t timestamp_ntz")
        r = df.select(C.time_of_day("t").alias("h"), C.weekday_name("t").alias("d"),
                      C.month_name("t").alias("m")).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert (r.h, r.d, r.m) == ("00:30:00", "Sunday", "October")


def test_surrogate_keys_are_uuid_shaped_distinct_and_stable(spark):
    df = spark.createDataFrame([("delivered",), ("shipped",), (None,)], "s string")
    keys = [r.k for r in df.select(C.surrogate_key("dim_order_status", "s").alias("k")).collect()]
    again = [r.k for r in df.select(C.surrogate_key("dim_order_status", "s").alias("k")).collect()]
    assert keys == again and len(set(keys)) == 3
    assert all(len(k) == 36 and [len(p) for p in k.split("-")] == [8, 4, 4, 4, 12] for k in keys)


def test_null_tokens_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("nan",), ("NAN",), (" nan",), ("N/A",), ("ok",), ("",)], "v string")
    got = [r.v for r in df.select(C.null_tokens("v").alias("v")).collect()]
    assert got == [None, "NAN", " nan", None, "ok", None]


def test_order_value_is_item_count_times_first_line(spark):
    df = spark.createDataFrame([(2, D("20.00"), D("2.00")), (None, D("1.00"), D("1.00")),
                                (3, D("5.00"), None)], "n int, p decimal(10,2), f decimal(10,2)")
    got = [r.v for r in df.select(C.order_value("n", "p", "f").alias("v")).collect()]
    assert got == [D("44.00"), None, None]


def test_checks_find_what_is_wrong(spark):
    dim = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), ("b", "y")], "k string, v string")
    found = {(r.k, r.rows) for r in check_primary_key(dim, "k").collect()}
    assert found == {("a", 2), (None, 1)}
    assert [(r.v, r.rows) for r in check_unique(dim, "v").collect()] == [("y", 2)]
    fact = spark.createDataFrame([("o1", "a"), ("o2", "q"), ("o3", None)], "order_id string, fk string")
    assert [r.order_id for r in check_foreign_key(fact, "fk", dim, "k").collect()] == ["o2"]
    wide = spark.createDataFrame([("s" * 41,), ("ok",)], "order_status string")
    bad = bound_violations(wide, "dim_order_status", "order_status").collect()
    assert [(r.column_name, r.value) for r in bad] == [("order_status", "s" * 41)]
    money = spark.createDataFrame([("o1", D("100000000.00"), 40000), ("o2", D("1.00"), 1)],
                                  "order_id string, payment_value decimal(22,2), number_of_items int")
    bad = bound_violations(money, "fact_order", "order_id").collect()
    assert sorted((r.natural_key, r.column_name) for r in bad) == [("o1", "number_of_items"),
                                                                  ("o1", "payment_value")]
