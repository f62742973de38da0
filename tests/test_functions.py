"""Test column expressions on individual values. Malformed strings are synthetic test data."""

import hashlib
import math
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from wattledger.functions import (
    fields,
    keys,
    names,
    numbers,
    parsing,
    quoted,
    sql_string_literal,
    times,
)
from wattledger.functions.regression import fit_line


def assert_maps(spark, type_name, expression, expected):
    """Assert that an expression over column ``x`` maps each key of ``expected`` to its value."""
    inputs = spark.createDataFrame([(value,) for value in expected], f"x {type_name}")
    assert dict(inputs.select("x", expression).collect()) == expected


def test_normalize_name_keeps_ascii_letters_and_digits(spark):
    expected = {"Côte d'Ivoire": "ctedivoire", " G-20 ": "g20", "中国": "", None: None}
    assert_maps(spark, "string", names.normalize_name("x"), expected)


def test_normalize_plant_name_replaces_characters_before_uppercasing(spark):
    expected = {
        "la peña ": "LA_PEÑA_",
        "PEÑA": "PENA",
        "Pe�a": "PENA",
        "ß": "SS",
        None: None,
    }
    assert_maps(spark, "string", names.plant_name("x"), expected)


def test_normalize_upper_name_replaces_n_tilde_and_keeps_spaces(spark):
    expected = {"la peña": "LA PENA", "pe�a": "PENA", None: None}
    assert_maps(spark, "string", names.normalize_upper_name("x"), expected)


def test_decimal_comma_numbers(spark):
    valid = {
        "123,34": 123.34,
        "7.5": 7.5,
        "222.": 222,
        ",5": 0.5,
        "1,5E2": 150,
        " -3\t": -3,
    }
    valid["1" + "0" * 40] = 1e40
    invalid = [
        "1.234,56",
        "12,5 MW",
        "1_000",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "",
        ",",
        "٣",
    ]
    expected = valid | dict.fromkeys([*invalid, None])
    assert_maps(spark, "string", parsing.parse_decimal_comma("x"), expected)
    expected_validity = {text: text in valid for text in expected}
    assert_maps(
        spark, "string", parsing.is_decimal_comma_number("x"), expected_validity
    )


@pytest.mark.parametrize(
    ("type_name", "readable", "junk"),
    [
        (
            "int",
            {"+07": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "7\n", "7.0", "7h"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808"]),
        ("double", {".5": 0.5, "-1e3": -1000}, ["1,5", "1f", "inf", "1e999", " 1"]),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2025-02-29", "2025-1-5", "2025"]),
        (
            "timestamp_ntz",
            {
                "2024-09-08": datetime(2024, 9, 8),
                "2024-09-08 00:05:00": datetime(2024, 9, 8, 0, 5),
            },
            ["2025-01-21 24:00:00", "2025-01-21T01:00:00", "21/01/2025"],
        ),
    ],
)
def test_strict_parsing(spark, type_name, readable, junk):
    assert_maps(
        spark,
        "string",
        parsing.parse_as("x", type_name),
        readable | dict.fromkeys(junk),
    )


def test_hash_keys_skip_nulls_and_do_not_escape_separators(spark):
    rows = [("a", "b", "ñ"), ("a|", "b", None), (None, "a", "b"), (None, None, None)]
    hashed = spark.createDataFrame(rows, "x string, y string, z string").select(
        keys.sha1_key("x", "y", "z"), keys.sha256_key("x", "y", "z", separator="|")
    )
    payloads = [text.encode() for text in ("a|b|ñ", "a||b", "a|b", "")]
    expected = [
        (hashlib.sha1(data).hexdigest(), hashlib.sha256(data).hexdigest())
        for data in payloads
    ]
    assert hashed.collect() == expected


def test_rounding_matches_decimal_arithmetic(spark):
    rng = Random(3)
    values = [8.915, 8.925, -8.915, 0.005, 0.0050004, 0.0050006, 1e9 + 0.125, 1e15]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(2000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(2000)]

    def reference_round(value):
        millionths = Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return float(millionths.quantize(Decimal("1e-2"), ROUND_HALF_EVEN))

    expected = {value: reference_round(value) for value in values} | {
        None: None,
        math.inf: math.inf,
    }
    assert_maps(spark, "double", numbers.to_hundredths("x"), expected)


def test_rounding_never_returns_negative_zero(spark):
    assert_maps(
        spark, "double", numbers.to_hundredths("x").cast("string"), {-0.001: "0.0"}
    )


def test_parse_leading_hour_uses_first_two_characters(spark):
    expected = {
        0: 0,
        23: 23,
        24: None,
        -1: None,
        123: 12,
        1300: 13,
        900: None,
        None: None,
    }
    assert_maps(spark, "int", times.parse_leading_hour("x"), expected)


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    midnight = datetime(2024, 9, 8)
    dst_gap_time = datetime(2024, 9, 8, 0, 45)
    x = times.timestamp_literal(dst_gap_time)
    result = spark.range(1).select(
        times.hour_start(x),
        times.at_hour(times.calendar_date(x), lit(0)),
        times.add_hours(times.add_hours(x, -5), 5),
        times.hours_between(times.timestamp_literal(datetime(2024, 9, 7, 23)), x),
        times.from_epoch_micros(times.to_epoch_micros(x)),
        times.hour_start(times.timestamp_literal(datetime(1969, 12, 31, 23, 30))),
    )
    pre_epoch_hour = datetime(1969, 12, 31, 23)
    assert result.first() == (
        midnight,
        midnight,
        dst_gap_time,
        1.75,
        dst_gap_time,
        pre_epoch_hour,
    )


def test_split_fields_ignores_quoted_delimiters(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";c;""': ["a;b", "c", ""],
        'a"b;c"d;e': ['a"b;c"d', "e"],
        'a;"never closed;b': ["a", '"never closed;b'],
    }
    assert_maps(spark, "string", fields.split_fields("x", ";"), expected)


def test_common_type_infers_narrowest_compatible_type(spark):
    columns = [
        ("int", ["1", None, "-2"]),
        ("bigint", ["1", "3000000000"]),
        ("double", ["3000000000", "99999999999999999999"]),
        ("date", ["2025-01-21"]),
        ("timestamp", ["2025-01-21", "2025-01-21 05:00:00"]),
        ("string", ["1", "2025-01-21"]),
        ("string", ["1.5", "1,5"]),
        (None, [None]),
    ]
    cells = [(i, text) for i, (_, texts) in enumerate(columns) for text in texts]
    grouped = spark.createDataFrame(cells, "number int, x string").groupBy("number")
    inferred = grouped.agg(fields.common_type(fields.type_rank("x")))
    assert_same_rows(
        inferred, [(i, type_name) for i, (type_name, _) in enumerate(columns)]
    )


def test_fit_line_handles_regular_and_degenerate_cases(spark):
    points = {
        "sloped": [(0.0, 1.0), (1.0, 2.0), (2.0, 5.0)],
        "flat": [(0.1, 0.3), (0.2, 0.3), (0.7, 0.3)],
        "vertical": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
    }
    rows = [(name, *point) for name in points for point in points[name]]
    line = fit_line("x", "y")
    grouped = spark.createDataFrame(rows, "name string, x double, y double").groupBy(
        "name"
    )
    assert_same_rows(
        grouped.agg(line.slope, line.at(0), line.r_squared),
        [
            ("sloped", 2, 2 / 3, 12 / 13),
            ("flat", 0, 0.3, None),
            ("vertical", None, None, None),
        ],
    )


@pytest.mark.parametrize("text", ["a.b", "a`b", "it's", "back\\slash'", "{n}"])
def test_sql_quoting_preserves_special_characters(spark, text):
    result = spark.range(1).selectExpr(f"{sql_string_literal(text)} AS {quoted(text)}")
    assert result.first().asDict() == {text: text}


def test_sql_string_literal_prevents_variable_substitution(spark):
    text = "${system:user.dir}"
    assert spark.range(1).selectExpr(sql_string_literal(text)).first()[0] == text
