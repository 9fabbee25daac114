"""Tests for row-level column expressions, using synthetic strings."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from listweave.functions import scripts, text, times
from listweave.functions.dates import ends_within, share_a_day, with_date_range
from listweave.rules import CircaPadding
from tests.builders import make_df

UNARY_TEXT_CASES = [
    (text.clean, {"  Ab  C ": "ab  c", "\tÉ ": "\té ", " ": "", None: None}),
    (
        text.parse_id,
        {" 0042 ": 42, "-7": -7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "", "x12", "1.0", "1 2", "7\t", "7\n", "٧", None]),
    ),
    (text.words, {"al-brel,  жук 12b": ["al", "brel", "жук", "12b"], "--": []}),
    (text.sorted_words, {"teskil, orvan orvan": "orvan orvan teskil"}),
    (
        text.list_pieces,
        {"(1) Eld (2) Varn, Sudia": ["eld", "varn", "sudia"], " , ": []},
    ),
    (
        text.street_address,
        {" 1 Mill Rd, , Eld ,": "1 mill rd, eld", ", , Eld, ,": None},
    ),
    (
        text.real_number,
        {"AB-12 34": "ab1234", "000000": "", "unknown": "", "12-345": ""},
    ),
    (text.sound_codes, {"ashcraft-tymczak": ["A261", "T522"], "pfister жук": ["P236"]}),
    (scripts.latin_forms, {"жук": ["zhuk", "zuk"], "šárka łos": ["sarka los"] * 2}),
    (scripts.script_of, {"жuk": "cyrillic", "šarka": "accented", "sarka 1": "plain"}),
]

NUMERIC_DATES = {
    "17/08/1957": "1957-08-17 1957-08-17",
    "29/02/1960": "1960-02-29 1960-02-29",
    "00/08/1957": "1957-08-01 1957-08-31",
    "31/02/1957": "1957-02-01 1957-02-28",
    "17/08/1957 (?)": "1957-08-01 1957-08-31",
    "00/00/1957": "1957-01-01 1957-12-31",
    "17/13/1957": "1957-01-01 1957-12-31",
    "5/4/1957": "1957-01-01 1957-12-31",
} | dict.fromkeys(["1957", "", "00/00/0000", "01/01/57", "01/01/19571", None], "")

WORDED_DATES = {
    "17 aug 1957": "1957-08-17 1957-08-17",
    "feb 1960": "1960-02-01 1960-02-29",
    "1938": "1938-01-01 1938-12-31",
    "7 aug 1957": "1957-01-01 1957-12-31",
    "31 sep 1957": "1957-01-01 1957-12-31",
    "circa 1938": "1937-07-01 1939-06-30",
    "circa 02 jan 1971": "1970-12-18 1971-01-17",
    "circa feb 1961": "1960-12-01 1961-04-28",
    "may 1972 to feb 1973": "1972-05-01 1973-02-28",
    "circa 01 jan 1930 to 1935": "1929-07-01 1936-06-30",
    "1949 to 1950 to 1951": "1949-01-01 1950-12-31",
    "1949 to unknown": "1949-01-01 1949-12-31",
    "1951 to 1949": "1951-01-01 1949-12-31",
} | dict.fromkeys(["unknown", "", "0000", None], "")


def _parse_date_ranges(spark, dates, **parse_options):
    ranges_df = with_date_range(
        make_df(spark, [(dob,) for dob in dates], "dob string"), **parse_options
    )
    return dict(
        ranges_df.select("dob", F.concat_ws(" ", "min_dob", "max_dob")).collect()
    )


@pytest.mark.parametrize(("function", "expected"), UNARY_TEXT_CASES)
def test_unary_text_function(spark, function, expected):
    input_df = make_df(spark, [(value,) for value in expected], "value string")
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_comparisons_distinguish_null_from_empty_string(spark):
    expected = [
        ("eld, sudia", "sudia,eld", 9, False, 2),
        ("a, x, x", "x", 6, False, 1),
        ("𠮷é", "𠮷e", 1, True, 0),
        ("", "", 0, True, 1),
        ("", ", , , ,", 7, False, 1),
        ("norland", None, 1, True, -1),
        (None, None, 1, True, -1),
    ]
    actual_df = make_df(
        spark, [row[:2] for row in expected], "a string, b string"
    ).select(
        "*",
        text.edit_distance_or_default("a", "b", missing=1),
        text.within_edit_distance("a", "b", limit=2, missing=1),
        text.count_shared_items("a", "b"),
    )
    assert actual_df.collect() == expected


def test_parses_numeric_dates_to_ranges_at_known_precision(spark):
    assert _parse_date_ranges(spark, NUMERIC_DATES) == NUMERIC_DATES


def test_parses_worded_dates_ranges_and_circa(spark):
    assert _parse_date_ranges(spark, WORDED_DATES, is_worded=True) == WORDED_DATES


def test_circa_padding_depends_on_date_precision(spark):
    expected = {
        "circa 10 may 1970": "1970-05-09 1970-05-11",
        "circa may 1970": "1970-05-01 1970-05-31",
        "circa 1970": "1969-01-01 1971-12-31",
    }
    assert (
        _parse_date_ranges(
            spark, expected, is_worded=True, padding=CircaPadding(1, 0, 12)
        )
        == expected
    )


def test_only_symmetric_overlap_check_accepts_enclosing_range(spark):
    expected = {
        (5, 5, 1, 9): (True, True),
        (1, 5, 5, 9): (True, True),
        (1, 9, 5, 5): (False, True),
        (1, 4, 5, 9): (False, False),
        (1, 9, 6, 4): (False, False),
    }
    rows = [[date(1970, 1, day) for day in days] for days in expected]
    ranges_df = make_df(
        spark, rows, "a_min_dob date, a_max_dob date, b_min_dob date, b_max_dob date"
    )
    actual_df = ranges_df.select(ends_within("a_", "b_"), share_a_day("a_", "b_"))
    assert actual_df.collect() == list(expected.values())


def test_time_buckets_use_utc_and_round_down(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 1, tzinfo=UTC),
    ]
    buckets_df = make_df(spark, [(ts,) for ts in timestamps], "time timestamp").select(
        F.unix_seconds(times.utc_hour("time")),
        times.utc_date("time"),
        times.time_bucket("time", timedelta(days=1)),
    )
    assert buckets_df.collect() == [
        (ts.replace(minute=0).timestamp(), ts.date(), ts.timestamp() // 86400)
        for ts in timestamps
    ]
