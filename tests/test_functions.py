"""Test column expressions against hand-computed results and Python's standard library parsers."""

import json
import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, struct, when

from instalake.functions import binary, json_objects, prices, specs, text, times
from instalake.operators.catalog import mean_prices_from_totals, aggregate_price_totals
from instalake.session import configured
from tests.support import apply_column_function, spark_hypothesis_settings, table


def assert_column_results(spark, function, cases: dict, data_type: str = "string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_titles_split_at_the_first_space_without_trimming(spark):
    cases = {
        "Acme X1 Pro": ("Acme", "X1 Pro"),
        "Solo": ("Solo", ""),
        " Lead X": ("", "Lead X"),
        "A  B ": ("A", " B "),
        "A B C": ("A B", "C"),
        "": (None, None),
        None: (None, None),
    }
    assert_column_results(
        spark,
        lambda title: struct(text.extract_brand(title), text.extract_model(title)),
        cases,
    )


def test_normalizes_case_and_unicode_whitespace(spark):
    assert_column_results(
        spark,
        text.normal_form,
        {" ЁЖ \tX\n": "ёж x", "É \u0085e": "é e", "　": None, None: None},
    )


def test_canonical_phone(spark):
    cases = {
        "+7 (501) 234-56-78": "5012345678",
        "80012345678": "12345678",
        "7012345678": "7012345678",
        "000": None,
        "١٢": None,
    }
    assert_column_results(spark, text.canonical_phone, cases)


def test_page_price_is_truncated_not_rounded(spark):
    cases = {
        "120000.90": 120000,
        " 7 ": 7,
        "-3.9": -3,
        "1.x": 1,
        "120 000": None,
        ".5": None,
        "9" * 19: None,
        None: None,
    }
    assert_column_results(spark, prices.page_price, cases)


def test_usable_price(spark):
    cases = {
        " 10.50 ": 10.5,
        "007": 7.0,
        "0.01": 0.01,
        "0.00": None,
        "-1": None,
        "1e3": None,
        "5.": None,
        "5\n": None,
        "\t5": None,
    }
    assert_column_results(spark, prices.usable_price, cases)


def compute_catalog_prices(offers_df) -> list:
    return (
        mean_prices_from_totals(
            aggregate_price_totals(offers_df, ["model"]), ["model"], "price"
        )
        .drop("offers")
        .collect()
    )


def test_mean_is_exact_when_high_precision_amounts_nearly_cancel(spark):
    rng, groups = random.Random(1), []
    for _ in range(300):
        scale = rng.randrange(70)
        amounts = [
            rng.randrange(-(10**90), 10**90) // 10 ** rng.randrange(90)
            for _ in range(3)
        ]
        amounts.append(
            4 * rng.randrange(-9, 9) * 10**scale + rng.choice([-1, 0, 1]) - sum(amounts)
        )
        groups.append([f"{Decimal(f'{amount}e-{scale}'):f}" for amount in amounts])
    offers_df = table(
        spark,
        "model int, price string",
        [(model, price) for model, group in enumerate(groups) for price in group],
    )
    expected = [math.trunc(sum(map(Fraction, group)) / 4) for group in groups]
    assert [mean for _, mean in sorted(compute_catalog_prices(offers_df))] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_catalog_price_is_exact_mean_truncated_toward_zero(spark, ansi):
    cases = {
        ("100", "101"): 100,
        ("-100", "-101"): -100,
        ("10", "x", None): 10,
        ("0.1",) * 9 + ("9.1",): 1,
        ("2147483647.9",): 2147483647,
        ("-2147483648.9",): -2147483648,
        ("2147483648",): None,
        ("9" * 20,) * 2: None,
        ("9" * 50, "1"): None,
        ("9" * 19, "-" + "9" * 19, "30"): 10,
        ("x",): None,
        ("99." + "9" * 19,): 99,
        (" -99." + "9" * 500 + " ",): -99,
        ("99." + "9" * 70, "100." + "0" * 69 + "1"): 100,
        ("200", "-0." + "0" * 90 + "1"): 99,
        ("1" + "0" * 20, "-1" + "0" * 20, "30"): 10,
        ("1" + "0" * 400, "-" + "9" * 400, "29"): 10,
        ("0" * 100 + "7",): 7,
    }
    offers_df = table(
        spark,
        "model int, price string",
        [(model, price) for model, group in enumerate(cases) for price in group],
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        means = compute_catalog_prices(offers_df)
    assert [mean for _, mean in sorted(means)] == list(cases.values())


@spark_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 20), st.decimals(-(10**10), 10**10, places=6)),
        min_size=100,
        max_size=200,
    )
)
def test_catalog_price_matches_fraction_arithmetic(spark, amounts):
    offers_df = table(
        spark,
        "model int, price string",
        [(model, f"{amount:f}") for model, amount in amounts],
    )
    for model, price in compute_catalog_prices(offers_df):
        model_amounts = [
            Fraction(amount) for offer_model, amount in amounts if offer_model == model
        ]
        mean = math.trunc(sum(model_amounts) / len(model_amounts))
        assert price == (mean if -(2**31) <= mean < 2**31 else None)


@spark_hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    ", Оперативная память: ",
                    ", Встроенная память: ",
                    "4",
                    "٤",
                    "1.5",
                    " ",
                    " Гб",
                    ",",
                    "\n",
                ]
            ),
            max_size=12,
        ).map("".join),
        min_size=100,
        max_size=200,
    )
)
def test_specification_patterns_match_python_regex(spark, excerpts):
    excerpts = [
        *excerpts,
        ", Оперативная память: ٤ Гб, Цвет: синий, Встроенная память: 64Гб, 2 SIM",
    ]
    actual = apply_column_function(
        spark,
        lambda excerpt: struct(specs.ram_text(excerpt), specs.storage_text(excerpt)),
        excerpts,
    )
    for excerpt, pair in zip(excerpts, actual):
        matches = (
            re.search(pattern, excerpt)
            for pattern in (specs.RAM_PATTERN, specs.STORAGE_PATTERN)
        )
        assert tuple(pair) == tuple(
            match and " ".join(match.groups()) for match in matches
        )


def test_megabytes(spark):
    cases = {
        "512 Мб": 512,
        "4ГБ, Цвет": 4096,
        "999999999  tb": 999999999 * 2**20,
        "1234567890 MB": None,
        " 4 Гб": None,
        "2 модуля": None,
    }
    assert_column_results(spark, specs.megabytes, cases)


def test_parses_only_valid_timestamps(spark):
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-1-1 0:0:0",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        "2024-01-01",
    ]
    assert_column_results(
        spark,
        times.parse_time,
        {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
        | dict.fromkeys(out_of_range + malformed),
    )
    assert_column_results(
        spark,
        lambda value: times.parse_time(value, padded=False),
        {"2024-1-2 3:4:5": datetime(2024, 1, 2, 3, 4, 5)},
    )


def test_timestamps_ignore_dst_and_gregorian_cutover(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 1, 999999),
        datetime(1582, 10, 10),
        datetime(1, 1, 1, 0, 0, 0, 5),
    ]
    assert_column_results(
        spark,
        times.whole_seconds,
        {ts: ts.replace(microsecond=0) for ts in timestamps},
        "timestamp_ntz",
    )
    assert_column_results(
        spark,
        times.format_time,
        {ts: ts.isoformat(" ", "seconds") for ts in timestamps},
        "timestamp_ntz",
    )
    micros_by_ts = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert_column_results(spark, times.epoch_micros, micros_by_ts, "timestamp_ntz")
    assert_column_results(
        spark,
        times.from_epoch_micros,
        {micros: ts for ts, micros in micros_by_ts.items()},
        "bigint",
    )


def test_to_big_endian_returns_null_when_out_of_range(spark):
    cases = {
        0: b"\x00\x00",
        258: b"\x01\x02",
        65535: b"\xff\xff",
        65536: None,
        -1: None,
    }
    assert_column_results(
        spark, lambda number: binary.to_big_endian(number, 2), cases, "bigint"
    )


def test_parses_only_a_single_strict_json_object(spark):
    nonstandard_json = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "{a: 1}",
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"a": 1} // c',
        "﻿{}",
    ]
    not_single_object = [
        None,
        "",
        " ",
        "null",
        "1",
        '"a"',
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{},{"end":0}]',
        '{"a": "',
        '{"a": 1}"',
    ]
    valid_cases = {
        " {}\n": [],
        '{"b": {"c": 1, "c": 2}, "a": "}", "b": 1, "": 0}': ["", "a", "b"],
        '{"\\u0061\\"": "\\\\"}': ['a"'],
    }
    assert_column_results(
        spark,
        lambda body: json_objects.get_member_names(
            json_objects.parse_json_object(body)
        ),
        valid_cases | dict.fromkeys(nonstandard_json + not_single_object),
    )


def test_json_members_preserve_type_and_use_last_duplicate_key(spark):
    def parse_member(value):
        members = json_objects.parse_json_object(
            concat(lit('{"a": "first", "b": {"a": 0}, "a": '), value, lit("}"))
        )
        raw = json_objects.get_member(members, "a")
        return struct(
            json_objects.as_string(raw),
            json_objects.as_string(raw, or_integer=True),
            json_objects.as_integer(raw),
            json_objects.as_integer(raw, or_quoted=True),
            json_objects.as_number(raw),
        )

    all_nulls = (None,) * 5
    cases = {
        "12": (None, "12", 12, 12, 12.0),
        '"012"': ("012", "012", None, 12, 12.0),
        '" \\u044f~"': (" я~", " я~", None, None, None),
        '"NaN"': ("NaN", "NaN", None, None, None),
        "1.0": (None, None, None, None, 1.0),
        "1e2": (None, None, None, None, 100.0),
        str(2**63): (None, str(2**63), None, None, 2.0**63),
        **dict.fromkeys(["1e999", "true", "null", "[1]", "{}"], all_nulls),
    }
    assert_column_results(spark, parse_member, cases)


@spark_hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([*'{}[]:,"\\ 1', '"a"', '"a":', '"b":1']), max_size=7
        ).map("".join),
        min_size=150,
        max_size=250,
    )
)
def test_json_validation_matches_python_parser(spark, fragments):
    def parse_keys(body):
        try:
            return sorted(json.loads(body))
        except ValueError:
            return None

    bodies = ["{" + fragment + "}" for fragment in fragments]
    assert apply_column_function(
        spark,
        lambda body: json_objects.get_member_names(
            json_objects.parse_json_object(body)
        ),
        bodies,
    ) == list(map(parse_keys, bodies))


def test_parses_json_numbers_of_arbitrary_length(spark):
    zeros = "0" * 3000
    cases = {
        f'{{"n": 1.5{zeros}}}': (1.5, None),
        f'{{"a": [1{zeros}, "\\" 1{zeros}"], "b": true, "n": -2{zeros}e-3000}}': (
            -2.0,
            None,
        ),
        f'{{"n": 1{zeros}}}': (None, None),
        f'{{"n": "x 1{zeros} y"}}': (None, f"x 1{zeros} y"),
        f'{{"n": 0{zeros}}}': None,
        f'{{"n": 1{zeros}x}}': None,
        f'{{"n": 1, 1{zeros} : 2}}': None,
    }

    def parse_member(body):
        members = json_objects.parse_json_object(body)
        value = json_objects.get_member(members, "n")
        return when(
            members.isNotNull(),
            struct(json_objects.as_number(value), json_objects.as_string(value)),
        )

    assert apply_column_function(spark, parse_member, cases) == list(cases.values())
