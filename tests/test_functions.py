from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import rows
from tillhouse.functions import dates, hashing, numbers, parsing, rdf, text
from tillhouse.operators.frames import create_literal_df


@pytest.fixture
def assert_maps(spark):
    def check(function, cases):
        df = create_literal_df(spark, zip(cases), "value string")
        assert dict(rows(df, "value", function(col("value")))) == cases

    return check


def test_parse_integer_allows_only_padding_sign_and_leading_zeros(assert_maps):
    invalid = [
        "12.0",
        "12.",
        "#12",
        "1 2",
        "\t1",
        "1\n",
        "1\x7f",
        "\x7f1",
        "+",
        "1L",
        "٣",
        str(2**63),
        "",
        None,
    ]
    valid = {" 007 ": 7, "+2": 2, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    assert_maps(parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_price_reads_integer_before_first_space(assert_maps):
    assert_maps(
        parsing.parse_price,
        {" 12500 XOF": 12500, "12 500 XOF": 12, "12500XOF": None, "": None, None: None},
    )


def test_parse_time_reads_slashes_as_day_first_and_dashes_as_month_first(assert_maps):
    valid = {
        "2024-01-25 15:30:00": datetime(2024, 1, 25, 15, 30),
        " 2024-1-5 ": datetime(2024, 1, 5),
        "03/04/2024": datetime(2024, 4, 3),
        "17/05/2023 09:15": datetime(2023, 5, 17, 9, 15),
        "1/5/2023 1:2:3": datetime(2023, 5, 1, 1, 2, 3),
        "03-04-2024": datetime(2024, 3, 4),
        "02-29-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "12-31-1969 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        "31/02/2023",
        "2024-01-25 15:30",
        "2024-01-25 24:00:00",
        "2024-001-25",
        "0000-01-01",
        "5 mai 2024",
    ]
    assert_maps(parsing.parse_time, valid | dict.fromkeys(invalid))


def test_timestamps_and_dates_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    # The first timestamp falls in this time zone's daylight saving gap.
    df = create_literal_df(
        session, [("2024-03-10 02:30:00",), ("1969-12-31 23:59:59",)], "value string"
    )
    timestamp = parsing.parse_time("value")
    assert rows(
        df, timestamp, dates.utc_day(timestamp), dates.format_utc_timestamp(timestamp)
    ) == [
        (datetime(2024, 3, 10, 2, 30), date(2024, 3, 10), "2024-03-10 02:30:00"),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), "1969-12-31 23:59:59"),
    ]


def test_is_missing_detects_null_blank_and_nan(assert_maps):
    present = dict.fromkeys(["abc", "NA", "null", "\t", "nana"], False)
    assert_maps(
        text.is_missing, present | dict.fromkeys([None, "", "   ", " NaN "], True)
    )


def test_text_normalization(assert_maps):
    assert_maps(
        text.capitalize_first,
        {" jEAN pAUL": "Jean paul", "éLODIE": "Élodie", "": "", None: None},
    )
    assert_maps(text.slugify, {" Mobile  Money ": "mobile__money", None: None})
    assert_maps(text.blank_to_null, {"  ": None, " nan ": "nan"})
    assert_maps(
        lambda first_name: text.full_name(first_name, lit("B")),
        {"A": "A B", "": " B", None: None},
    )
    assert_maps(
        lambda country: text.canonicalize(country, {"Sénégal": ["sn", "sénégal"]}),
        {" SN ": "Sénégal", "SÉNÉGAL": "Sénégal", " togo ": "togo", None: None},
    )


def test_hash_key_matches_existing_warehouse_keys(assert_maps):
    known_hashes = {
        "1": "c4ca4238a0b923820dcc509a6f75849b",
        None: "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    }
    assert_maps(
        hashing.hash_key, known_hashes | {"": "d41d8cd98f00b204e9800998ecf8427e"}
    )


def test_percentages_round_half_away_from_zero(spark):
    large_total = 2_000 * 10**15
    cases = [
        (699, 2000, 35.0),
        (-301, 2000, -15.1),
        (1, 3, 33.3),
        (-1, 10**6, 0.0),
        (699 * 10**15 - 1, large_total, 34.9),
    ]
    df = create_literal_df(spark, cases, "part bigint, whole bigint, expected double")
    assert (
        rows(
            df,
            "part",
            "whole",
            numbers.percent_to_one_decimal(col("part"), col("whole")),
        )
        == cases
    )


def test_escapes_are_decoded_once_from_left_to_right(assert_maps):
    assert_maps(
        rdf.unescape_text,
        {
            r"a\\n\n\"\t": 'a\\n\n"\t',
            r"\u005Cn": "\\n",
            r"\u00e9\U000000E9\uFEFF": "éé\ufeff",
            r"\U0001F33F\uD83C\uDF3F": "🌿🌿",
            r"\uD83C \U00110000": "\ufffd \ufffd",
        },
    )


def test_term_number_parses_only_well_formed_numeric_literals(assert_maps):
    invalid = [
        '"5"',
        '"5"^^<xsd:string>',
        '"1e3"^^<xsd:decimal>',
        '" 5"^^<xsd:integer>',
        '"5"@fr',
        "kg:5",
    ]
    assert_maps(
        rdf.term_number,
        {'"-5"^^<xsd:integer>': -5, '"+0.5"^^<xsd:decimal>': 0.5}
        | dict.fromkeys(invalid),
    )
