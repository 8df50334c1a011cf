"""Cleaners and reports on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

from tidymart.operators.cleaners import clean_cards, clean_stores, clean_times, clean_users
from tidymart.schemas import RAW_SCHEMAS


def _raw(spark, source, rows):
    names = RAW_SCHEMAS[source].fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS[source])


def test_users_country_fix_email_rule_and_duplicates(spark):
    # Made-up user rows for the test.
    base = {"first_name": "Ann", "last_name": "Lee", "date_of_birth": "2001 March 04",
            "email_address": "ann@example.com", "country": "United Kingdom",
            "country_code": "GGB", "phone_number": "+44(0)20 7946 0958",
            "join_date": "March 2001 04", "user_uuid": "0e872a2c-4856-4016-ae5c-8d3df0f10faf"}
    rows = [dict(base, index=1), dict(base, index=2),          # same content, new index
            dict(base, index=3, email_address="bob@@example.com", first_name="Bob"),
            dict(base, index=4, email_address="no-at-sign", first_name="Cy"),
            dict(base, index=5, email_address=None, first_name="Di"),
            {"index": 6, **{k: "NULL" for k in base}}]
    out = clean_users(_raw(spark, "legacy_users", rows)).orderBy("first_name").collect()
    assert [r.first_name for r in out] == ["Ann", "Bob"]
    assert out[0].country_code == "GB" and out[0].phone_number == "002079460958"
    assert out[0].date_of_birth == dt.date(2001, 3, 4) == out[0].join_date


def test_cards_deduplicate_before_repair(spark):
    # Made-up card rows for the test.
    rows = [{"card_number": "??123", "expiry_date": "01/25", "date_payment_confirmed": "2020-01-02"},
            {"card_number": "123", "expiry_date": "01/25", "date_payment_confirmed": "2020-01-02"},
            {"card_number": "123", "expiry_date": "01/25", "date_payment_confirmed": "2020-01-02"},
            {"card_number": "999", "expiry_date": "JUNK", "date_payment_confirmed": None},
            {"card_number": "777", "expiry_date": None}]
    out = clean_cards(_raw(spark, "card_details", rows)).collect()
    assert sorted(r.card_number for r in out) == ["123", "123"]


def test_stores_types_continents_and_numbers(spark):
    rows = [{"index": 0, "store_code": "A", "store_type": "Local", "continent": "eeEurope",
             "longitude": "-0.1276", "latitude": "51.5", "staff_numbers": "3n9",
             "opening_date": "2001/03/04", "country_code": "GB"},
            {"index": 0, "store_code": "B", "store_type": "local", "continent": "Europe"},
            {"index": 0, "store_code": "C", "store_type": "Outlet", "continent": "eeAmerica",
             "staff_numbers": "99999999"}]
    out = {r.store_code: r for r in clean_stores(_raw(spark, "store_details", rows)).collect()}
    assert set(out) == {"A", "C"}
    a = out["A"]
    assert (a.continent, a.longitude, a.staff_numbers, a.opening_date) == \
        ("Europe", 0.1276, 39, dt.date(2001, 3, 4))
    assert out["C"].continent == "America" and out["C"].staff_numbers is None
    signed = clean_stores(_raw(spark, "store_details", rows[:1]), keep_sign=True).first()
    assert signed.longitude == -0.1276


def test_times_keep_repeats_and_drop_bad_dates(spark):
    rows = [{"year": "2001", "month": "3", "day": "4", "timestamp": "05:06:07",
             "time_period": "Morning", "date_uuid": "u1"}] * 2 + [
            {"year": "2001", "month": "2", "day": "30", "timestamp": "05:06:07",
             "time_period": "Morning", "date_uuid": "u2"},
            {"year": "2001", "month": "3", "day": "4", "timestamp": "05:06:07",
             "time_period": None, "date_uuid": "u3"}]
    out = clean_times(_raw(spark, "date_times", rows)).collect()
    assert [(r.date_uuid, r.date_timestamp) for r in out] == \
        [("u1", dt.datetime(2001, 3, 4, 5, 6, 7))] * 2
