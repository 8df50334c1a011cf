"""Column functions on hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidymart.functions import (availability_flag, currency_symbol, is_uuid, keep_numeric,
                                normalise_phone, nullify_token, parse_mixed_date, parse_price,
                                strip_characters, validate_uk_phone, weight_class, weight_to_kg)
from tidymart.functions.dates import assemble_timestamp
from tidymart.functions.ids import packed_id, unpacked_id


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_null_tokens(spark):
    got = _apply(spark, ["NULL", "None", "nAn", "N/A", "", " null", "nullish", None], nullify_token)
    assert got == [None, None, None, "N/A", "", " null", "nullish", None]


def test_strip_and_keep_numeric(spark):
    assert _apply(spark, ["??4971.85", None], strip_characters) == ["497185", None]
    assert _apply(spark, ["3n9", "N/A", "-0.1276", None], keep_numeric) == ["39", None, "0.1276", None]
    assert _apply(spark, ["-0.1276"], lambda c: keep_numeric(c, keep_sign=True)) == ["-0.1276"]


def test_packed_ids_are_short_and_keep_the_text(spark):
    uuid = "0105ebb1-2c09-4682-b79b-4c4918b97275"
    values = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "4971858637664481", "0123", "123", "00123", "f123", "", " ",
              "1" * 29, "1" * 30, "1" * 32, "é" * 8, "x" * 16, "TA-B43910A6", None]
    packed = _apply(spark, values, packed_id)
    assert _apply(spark, values, lambda c: unpacked_id(packed_id(c))) == values
    assert len({bytes(p) for p in packed if p is not None}) == len(values) - 1
    assert [len(packed[i]) for i in (0, 4, 5, 6)] == [16, 8, 2, 2]


PHONES = ["020 7946 0958", "+44 20 7946 0958", "+4402079460958", "(0161) 496 0123",
          "+44(0)20 7946 0958", "0044 20 7946 0958", "020 7946 0958 x123", "+49 30 901820",
          "(212) 555-0100", "020 7946 0958\n", None]


def test_uk_phone_as_published(spark):
    got = _apply(spark, PHONES, lambda c: normalise_phone(validate_uk_phone(c)))
    assert got == ["02079460958", "02079460958", "02079460958", "01614960123",
                   "002079460958", "00442079460958", "02079460958x123", None, None, None, None]


def test_uk_phone_canonical(spark):
    got = _apply(spark, PHONES[:7], lambda c: normalise_phone(validate_uk_phone(c), canonical=True))
    assert got[4] == "02079460958" and got[5] == "02079460958" and got[0] == "02079460958"


def test_weights(spark):
    values = ["1.6kg", "590g", "500ml", "77g .", "3", "-2kg", "2 x 3kg", "12 x 100g", "16oz",
              "1KG", "5mg", "ax5kg", "5d", "0x5kg", "NaN", "", None]
    got = _apply(spark, values, weight_to_kg)
    want = [1.6, 0.59, 0.5, 0.077, 3.0, 2.0, 6.0, 0.1] + [None] * 9
    assert [None if g is None else round(g, 9) for g in got] == want
    packs = _apply(spark, ["12 x 100g"], lambda c: weight_to_kg(c, multiply_packs=True))
    assert round(packs[0], 9) == 1.2


def test_weight_classes(spark):
    got = _apply(spark, [1.999, 2.0, 40.0, 140.0, None], weight_class, "double")
    assert got == ["Light", "Mid_Sized", "Heavy", "Truck_Required", "Truck_Required"]
    unknown = _apply(spark, [None], lambda c: weight_class(c, null_as_unknown=True), "double")
    assert unknown == [None]


def test_currency_and_price(spark):
    values = ["£39.99", "$1,299.00", "39.99", None, "£1.2.3", "€0.50"]
    assert _apply(spark, values, currency_symbol) == ["£", "$", "3", "£", "£", "€"]
    assert _apply(spark, values, parse_price) == [Decimal("39.99"), Decimal("1299.00"),
                                                  Decimal("39.99"), None, None, Decimal("0.50")]


def test_availability(spark):
    assert _apply(spark, ["Removed", "REMOVED", "available", "Still_available", None],
                  availability_flag) == [False, False, True, True, True]


def test_dates(spark):
    values = ["2001-03-04", "2001/03/04", "2001 March 04", "March 2001 04", "03/04/2001",
              "2001-02-30", "QX7ZP1", " 2001-03-04", None]
    want = [dt.date(2001, 3, 4)] * 5 + [None] * 4
    assert _apply(spark, values, parse_mixed_date) == want


def test_sale_timestamps(spark):
    df = spark.createDataFrame(
        [("2001", "3", "4", "05:06:07"), ("2001", "2", "30", "05:06:07"),
         ("2001", "13", "1", "05:06:07"), ("2001", "03", "04", "05:06:60"),
         (None, "3", "4", "05:06:07"), ("QXZ", "3", "4", "05:06:07")],
        "y string, m string, d string, t string")
    got = [r[0] for r in df.select(assemble_timestamp("y", "m", "d", "t")).collect()]
    assert got == [dt.datetime(2001, 3, 4, 5, 6, 7), None, None, None, None, None]


def test_uuid_shape(spark):
    assert _apply(spark, ["0e872a2c-4856-4016-ae5c-8d3df0f10faf",
                          "0E872A2C-4856-4016-AE5C-8D3DF0F10FAF",
                          " 0e872a2c-4856-4016-ae5c-8d3df0f10faf", "NULL"], is_uuid) == \
        [True, True, False, False]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=30))
def test_parsers_never_raise(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(weight_to_kg("v"), parse_mixed_date("v"), parse_price("v"),
                    normalise_phone(validate_uk_phone("v")), weight_class(weight_to_kg("v")))
    assert len(out.collect()) == len(values)
