"""Test the SQL expression helpers against literal expected values and Python's formatting."""

import hashlib
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import make_df
from weirhouse.functions import casts, geo, keys, lab, text, times
from weirhouse.functions.sql import identifier, literal


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Evaluate an expression over column ``v`` for each input value, with ANSI mode both on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression: str, values, data_type: str = "string") -> list:
        df = make_df(spark, [(value,) for value in values], f"v {data_type}")
        return [result for (result,) in df.coalesce(1).selectExpr(expression).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Assert that an expression maps each key of a dictionary to its value."""

    def assert_cases(expression: str, cases: dict, data_type: str = "string") -> None:
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


def test_number_parsing_is_strict(check):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1,250",
        "4d",
        "12F",
        "<0.1",
        "0x10",
        "",
        ".",
        "7\n",
        "\t7",
        "٣",
        None,
    ]
    valid = {"7": 7.0, " 0.5 ": 0.5, "1.20E+03": 1200.0, "-.5": -0.5, "+5.": 5.0}
    check(text.number("v"), {**valid, **dict.fromkeys(invalid)})


def test_integers_must_fit_64_bits(check):
    check(
        text.parse_integer("v"),
        {
            "007": 7,
            " -3 ": -3,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "2.0": None,
        },
    )


def test_boolean_parsing_accepts_only_true_and_false(check):
    check(
        text.boolean("v"),
        {"TRUE": True, "false": False, "no": None, "T": None, "1": None, " true": None},
    )


def test_null_tokens_require_exact_match(check):
    check(
        text.nullify_null_tokens("v"),
        {**dict.fromkeys(text.NULL_TOKENS), " NA": " NA", "Na": "Na", "none": "none"},
    )


def test_sanitizes_column_names(check):
    names = {
        "Gauge Height (ft)": "Gauge_Height_ft_",
        "month number #": "month_number_",
        ":@id": "_id",
        "año": "año",
    }
    check(text.sanitize_column_name("v"), {**names, "a__b": "a__b"})


def test_format_double_uses_shortest_representation(check):
    integers = {
        0.0: "0",
        10.0: "10",
        10000.0: "10000",
        1e7: "10000000",
        999999999999999.0: "999999999999999",
    }
    fractions = {
        0.15: "0.15",
        0.001: "0.001",
        0.0001: "0.0001",
        -122.347749: "-122.347749",
        None: None,
    }
    exponents = {
        1e-5: "1e-05",
        -2.5e-5: "-2.5e-05",
        1e15: "1e+15",
        2e23: "2e+23",
        1.05e100: "1.05e+100",
    }
    check(text.format_double("v"), {**integers, **fractions, **exponents}, "double")


def test_format_double_matches_python_repr(evaluate):
    rng = random.Random(0)
    values = [
        round(rng.uniform(-9, 9), rng.randrange(18)) * 10.0 ** rng.randrange(-30, 14)
        for _ in range(3000)
    ]
    assert evaluate(text.format_double("v"), values, "double") == [
        repr(value).removesuffix(".0") for value in values
    ]


def test_parses_us_and_iso_timestamp_formats(check):
    nine_am = datetime(1967, 5, 3, 9)
    variants = [
        "05/03/1967 09:00",
        "05/03/1967 09:00:00",
        " 5/3/1967 9:00 ",
        "1967-05-03T09:00",
        " 1967-05-03 09:00 ",
    ]
    edge_cases = {
        "05/03/1967": datetime(1967, 5, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "2015-01-01T00:00:00.1234567": datetime(2015, 1, 1, microsecond=123456),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    check(times.wall_time("v"), {**dict.fromkeys(variants, nine_am), **edge_cases})


def test_invalid_timestamps_parse_to_null(check):
    out_of_range = [
        "2021-02-30",
        "02/30/2021",
        "13/1/2020",
        "2020-01-05 24:00",
        "01/02/2020 10:60",
        "0000-01-01",
    ]
    malformed = [
        "2015",
        "2020-1-5",
        "2020-01-05T10:00Z",
        "01/02/2020 10:5 ",
        "1/2/20",
        "2020-01-05\n",
        "now",
        "",
    ]
    check(times.wall_time("v"), dict.fromkeys([*out_of_range, *malformed, None]))


def test_timezone_suffix_and_offset_are_ignored(check):
    ten_am = datetime(2020, 3, 8, 10)
    suffixed = [
        "2020-03-08 10:00:00 +0530 IST",
        "2020-03-08 10:00 UTC",
        "2020-03-08T10:00:00-08:00 PST",
    ]
    check(
        times.parse_timestamp_ignoring_zone("v"),
        {**dict.fromkeys([*suffixed, "3/8/2020 10:00 UTC"], ten_am), "soon UTC": None},
    )


def test_utc_to_local_handles_dst_transitions(check):
    dst_start = {
        datetime(2024, 3, 10, 9): datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 10): datetime(2024, 3, 10, 3),
    }
    dst_end = {
        datetime(2024, 11, 3, 8): datetime(2024, 11, 3, 1),
        datetime(2024, 11, 3, 9): datetime(2024, 11, 3, 1),
    }
    check(times.utc_to_local("v"), {**dst_start, **dst_end}, "timestamp_ntz")


def test_month_names_require_exact_match(check):
    cases = {
        "February": date(2015, 2, 1),
        **dict.fromkeys(["january", "Jan", "March ", None]),
    }
    check(times.parse_named_month_start("v", "DATE '2015-07-19'"), cases)


def test_integer_cast_rounds_half_to_even(check):
    check(
        casts.convert("v", "double", "int"),
        {2.5: 2, 3.5: 4, 2.7: 3, -2.5: -2, None: None},
        "double",
    )
    check(casts.convert("v", "string", "smallint"), {"2015.0": 2015, "07": 7})


@pytest.mark.parametrize(
    ("value", "source", "target"),
    [
        (40_000, "bigint", "smallint"),
        (2.0**31, "double", "int"),
        ("4d", "string", "double"),
        ("bad", "string", "date"),
    ],
)
def test_invalid_cast_raises_with_column_name(evaluate, value, source, target):
    with pytest.raises(
        PySparkException, match=f"Column v holds a value unfit for {target}"
    ):
        evaluate(casts.convert("v", source, target), [value], source)


def test_parse_rejects_fractional_value_for_integer_type(evaluate):
    with pytest.raises(PySparkException, match="unfit for bigint: 2.5"):
        evaluate(casts.parse("v", "bigint"), ["2.5"])


def test_observation_key_matches_python_timestamp_formatting(check):
    timestamps = [
        datetime(2025, 3, 3, 10, 0, 0, 120000),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 1, 0, 0, 0, 1),
    ]
    expected = {
        ts: hashlib.md5(f"42{ts}".encode()).hexdigest() for ts in [*timestamps, None]
    }
    check(keys.observation_key("42", "v"), expected, "timestamp_ntz")


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    hash_inputs = {
        "Peña": "7-Peña",
        "": "7-",
        None: f"7-{keys.SURROGATE_KEY_NULL_PLACEHOLDER}",
    }
    expected = {
        value: hashlib.md5(hash_input.encode()).hexdigest()
        for value, hash_input in hash_inputs.items()
    }
    check(keys.surrogate_key("7", "v"), expected)


def test_identifies_non_detects(check):
    check(
        lab.is_non_detect("v"),
        {
            "<0.1": True,
            " < x": True,
            " nd ": True,
            "NDA": False,
            ">5": False,
            None: None,
        },
    )


def test_distance_across_antimeridian(evaluate):
    (distance_km,) = evaluate(
        geo.distance_km("0D", "179.5D", "0D", "v"), [-179.5], "double"
    )
    assert distance_km == pytest.approx(111.195, abs=0.001)


def test_quoting_escapes_special_characters(spark):
    special_chars = 'it\'s `a` \\ ${spark.app.name} "b"'
    result_df = spark.sql(f"SELECT {literal(special_chars)} AS {identifier('a`b.c')}")
    assert result_df.first().asDict() == {"a`b.c": special_chars}
