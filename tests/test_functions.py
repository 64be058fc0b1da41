"""Tests that compare column expressions with Python's datetime, fractions and json modules."""

import json
import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, collect_set

from quotemill.functions import clock, fields, rounding
from quotemill.functions.payloads import parse_error_reason, parse_json_object
from quotemill.functions.signatures import SIGNATURE_COLUMNS, set_signature
from tests.support import at, create_dataframe, settings


def evaluate_expressions(spark, dtype, values, *expressions):
    """Evaluate expressions on a column ``v`` of ``values`` and return the results in input order."""
    rows = (
        create_dataframe(spark, f"v {dtype}", [(value,) for value in values])
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def exact(value: float) -> Fraction:
    return Fraction(repr(value))


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    scaled = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return (scaled if value >= 0 else -scaled) / 10**digits


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_functions_are_independent_of_session_time_zone(spark, zone):
    expected_slots = {
        "2025-06-02 10:00:00": "2025-06-02 10:00",
        "2025-06-02 10:14:59.999999": "2025-06-02 10:00",
        "2025-06-02 10:15:00": "2025-06-02 10:30",
        "2025-06-02 10:44:59": "2025-06-02 10:30",
        "2025-06-02 10:45:00": "2025-06-02 11:00",
        "2025-03-09 02:20:30.5": "2025-03-09 02:30",
        "2024-02-28 23:50:00": "2024-02-29 00:00",
        "2025-12-31 23:45:00": "2026-01-01 00:00",
        "1969-12-31 23:20:00.25": "1969-12-31 23:30",
    }
    timestamp = col("v")
    elapsed_seconds = clock.seconds_between(
        clock.wall_time(date(2025, 1, 1)), timestamp
    ).cast("double")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate_expressions(
            spark,
            "timestamp_ntz",
            map(at, expected_slots),
            clock.round_to_half_hour(timestamp),
            clock.truncate_to_second(timestamp),
            elapsed_seconds,
        )
    assert actual == [
        (
            at(slot),
            at(text).replace(microsecond=0),
            (at(text) - at("2025-01-01")).total_seconds(),
        )
        for text, slot in expected_slots.items()
    ]


def test_calendar_fields_match_strftime(spark):
    days = [date(2015, 12, 20) + timedelta(offset) for offset in range(4000)]
    day = col("v")
    actual = evaluate_expressions(
        spark,
        "date",
        days,
        clock.sunday_week_of_year(day),
        clock.month_name(day),
        clock.weekday_name(day),
    )
    assert actual == [(int(f"{day:%U}"), f"{day:%B}", f"{day:%A}") for day in days]


def test_parses_and_validates_volumes(spark):
    # The malformed values are synthetic test data.
    valid = {
        "1.5K": 1500,
        "2M": 2e6,
        "1.005K": 1005,
        "007K": 7000,
        "0.0001K": 0.1,
        "0M": 0,
    }
    malformed = [
        "K",
        "x1M",
        "1,204.5K",
        "７M",
        "1.K",
        ".5K",
        "-1K",
        " 1K",
        "1e3K",
        "1.2.3K",
        "1KK",
    ]
    no_known_unit = [None, "", "900", "3.1B", "1.5k", "1.5K ", "1K\n"]
    text = col("v")
    actual = evaluate_expressions(
        spark,
        "string",
        [*valid, *malformed, *no_known_unit],
        fields.parse_volume(text),
        fields.is_malformed_volume(text),
        fields.has_volume_unit(text),
    )
    assert actual == (
        [(volume, False, True) for volume in valid.values()]
        + [(None, True, True)] * len(malformed)
        + [(None, False, False)] * len(no_known_unit)
    )


def test_extended_volume_units(spark):
    volume = fields.parse_volume(col("v"), fields.EXTENDED_VOLUME_UNITS)
    actual = evaluate_expressions(
        spark, "string", ["3.1B", "2T", "900", "1.5K", "", "B"], volume
    )
    assert actual == [3.1e9, 2e12, 900, 1500, None, None]


def test_parse_volume_returns_null_on_overflow(spark):
    texts = ["9" * 400 + "K", "0" * 400 + "1K", "1" + "0" * 299 + "K"]
    assert evaluate_expressions(
        spark, "string", texts, fields.parse_volume(col("v"))
    ) == [None, 1000, 1e302]


def test_split_location(spark):
    cases = {
        "Austin, Texas": ("Austin", "Texas", fields.USA),
        "Tbilisi, Georgia": ("Tbilisi", "Georgia", fields.USA),
        "Dublin, Ireland": ("Dublin", None, "Ireland"),
        "London, England, UK": ("London", None, "England"),
        "Washington, District of Columbia": (
            "Washington",
            None,
            "District of Columbia",
        ),
        "Austin,  Texas": ("Austin", None, " Texas"),
        "Austin,Texas": ("Austin,Texas", None, None),
        "Austin, ": ("Austin", None, ""),
        "A,, , Ohio": ("A,", None, ""),
        ", Guam": ("", "Guam", fields.USA),
        "": ("", None, None),
        None: (None, None, None),
    }
    actual = evaluate_expressions(
        spark, "string", cases, *fields.split_location(col("v"))
    )
    assert actual == list(cases.values())


def test_symbol_conversion_round_trips(spark):
    service_symbol = fields.to_cap_service_symbol(col("v"))
    actual = evaluate_expressions(
        spark,
        "string",
        ["AB.C.D", "AB"],
        service_symbol,
        fields.to_member_ticker(service_symbol),
    )
    assert actual == [("AB-C-D", "AB.C.D"), ("AB", "AB")]


def test_extract_email_address(spark):
    # These names and addresses are synthetic test data.
    cases = {
        " Ann@x.example ": "Ann@x.example",
        "Ann < ann@x.example >": "ann@x.example",
        "<old> Ann <new> tail>": "new",
        "<old> Ann <unclosed": "<old> Ann <unclosed",
        "\tann": "\tann",
        "Ann <>": None,
        "  ": None,
        None: None,
    }
    actual = evaluate_expressions(
        spark, "string", cases, fields.extract_email_address(col("v"))
    )
    assert actual == list(cases.values())


def test_price_change_rounding_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    start_prices = [
        rng.choice([200.0, 40.0, 0.2, 1000.0, -80.0, 123.45]) for _ in range(3000)
    ]
    price_pairs = [
        (start, round(start + rng.randint(-400, 400) * 0.0025, 4))
        for start in start_prices
    ]
    price_pairs += [
        (2e-12, 2.001e-12),
        (200.0, 200.0999999999999),
        (1e-13, 0.005),
        (2000.0, 1.0),
    ]
    result_df = create_dataframe(spark, "a double, b double", price_pairs).select(
        rounding.point_change("a", "b"), rounding.percent_change("a", "b")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            round_half_away_from_zero(exact(b) - exact(a), 2),
            round_half_away_from_zero((exact(b) / exact(a) - 1) * 100, 1),
        )
        for a, b in price_pairs
    ]


def test_percent_change_handles_edge_case_prices(spark):
    price_pairs = [
        (0.0, 5.0),
        (None, 5.0),
        (5.0, None),
        (100.0, 99.999),
        (1e200, 2e200),
    ]
    result_df = create_dataframe(spark, "a double, b double", price_pairs).select(
        rounding.percent_change("a", "b")
    )
    assert [repr(row[0]) for row in result_df.collect()] == [
        "None",
        "None",
        "None",
        "0.0",
        "100.0",
    ]


def test_weighted_price_rounds_ties_exactly(spark):
    rows = [(cents / 100, 1e12, 2e12) for cents in range(-300, 300)]
    rows += [(2.01, 3e13 + delta, 6e13) for delta in (-1, 0, 1)]
    rows += [(2.01, 1000.0004, 2000.0008), (1.0049999999, 7.0, 7.0)]
    rows += [(1.004999999999999, 3e40, 3e40), (1.005, 3e40, 3e40)]
    rows += [
        (2.01, 1e-30, -2e-30),
        (2.01e12, 1e-3, 2e9),
        (2.0099999999999e12, 1e-3, 2e9),
    ]
    result_df = create_dataframe(
        spark, "p double, c double, t double", [*rows, (1.0, 1.0, 0.0)]
    ).select(rounding.weighted_price("p", "c", "t"))
    expected = [
        round_half_away_from_zero(exact(price) * exact(cap) / exact(total), 2)
        for price, cap, total in rows
    ]
    assert [row[0] for row in result_df.collect()] == [*expected, None]


@pytest.mark.parametrize("digits", [0, 2])
def test_mean_rounding_matches_exact_arithmetic(spark, digits):
    rng = random.Random(2)
    groups = {
        key: [rng.randint(-500, 900) / 100 for _ in range(rng.choice([1, 2, 4]))]
        for key in range(1500)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    grouped = create_dataframe(spark, "k int, v double", [*rows, (-1, None)]).groupBy(
        "k"
    )
    assert dict(grouped.agg(rounding.exact_mean("v", digits)).collect()) == {
        -1: None
    } | {
        key: round_half_away_from_zero(sum(map(exact, values)) / len(values), digits)
        for key, values in groups.items()
    }


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([1e300, 1.0], 1e300),
        ([None], None),
        ([1e-20, 2e-20], 3e-20),
        ([1e30, 0.5, -1e30], 0.5),
        ([1000.0004, 999.9, 0.1004, None], 2000.0008),
    ],
)
def test_exact_sum(spark, values, total):
    df = create_dataframe(spark, "v double", [(value,) for value in values])
    assert spark.range(1).select(rounding.exact_sum(df, "v")).first()[0] == total


def parse_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict):
        return None
    field_types = (("n", float), ("t", str))
    return tuple(
        value[name] if isinstance(value.get(name), field_type) else None
        for name, field_type in field_types
    )


def test_parse_json_object_matches_strict_json_parser(spark):
    # All bodies are synthetic test data, and most are deliberately corrupted.
    bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"n":1}]',
        '"text"',
        "{}",
        "{},{}",
        "{}]",
        "{} junk",
    ]
    bodies += [
        '{"n":1,"n":2}',
        "{'n':1}",
        '{"n":NaN}',
        '{"n":"NaN"}',
        '{"n":"1","t":1}',
    ]
    bodies += [
        '{"N":1}',
        '{"n":true,"t":["a"]}',
        '{"n":1},"t":"x"',
        '{"_end":"x","n":1e2}',
    ]
    bodies += [
        '{"n":1,"_end_of_body":true}',
        '{"n":1},{"_end_of_body":true}] junk',
        "{},{}]",
    ]
    bodies += ["null,{}", "{}],[{}", '{"t":"]"}', "1", "{},{}] x"]
    seed_bodies = [
        '{"n": -1.5e1, "t": "3.1K"}',
        '{"old": {"n": 9, "t": [1, 2]}, "t": "a\\n\\"b", "n": 7}',
        '{"t": {"a": [1, "x"]}, "n": [2, {"b": "y"}]}',
    ]
    rng = random.Random(3)
    for _ in range(6000):
        seed_body = rng.choice(seed_bodies)
        position = rng.randrange(len(seed_body))
        insertion = rng.choice(["", *'{}[]",:\\ \t0.e-x'])
        bodies.append(
            seed_body[:position] + insertion + seed_body[position + rng.randint(0, 1) :]
        )
    actual = evaluate_expressions(
        spark, "string", bodies, parse_json_object(col("v"), ["n"], ["t"])
    )
    mismatches = {
        body
        for body, record in zip(bodies, actual)
        if record != parse_with_python(body)
    }
    assert not mismatches


def test_parse_error_reason(spark):
    body = col("v")
    error_reason = parse_error_reason(body, parse_json_object(body, ["n"]))
    actual = evaluate_expressions(
        spark, "string", [None, " ", "[]", "{}"], error_reason
    )
    assert actual == ["empty_body", "empty_body", "not_a_json_object", None]


def test_set_signature_distinguishes_sets_and_ignores_order(spark):
    sets = {
        1: [("a", "b"), ("c", None)],
        2: [("c", None), ("a", "b")],
        3: [("a", "b"), (None, "c")],
        4: [("a", "b")],
    }
    rows = [(key, *element) for key, elements in sets.items() for element in elements]
    grouped = create_dataframe(spark, "k int, x string, y string", rows).groupBy("k")
    result_df = (
        grouped.agg(*set_signature("x", "y"))
        .groupBy(SIGNATURE_COLUMNS)
        .agg(collect_set("k"))
    )
    assert sorted(sorted(row[-1]) for row in result_df.collect()) == [[1, 2], [3], [4]]


def test_calendar_names_do_not_use_date_format(spark, capsys):
    days = [date(2024, month, month) for month in range(1, 13)]
    days += [date(1969, 12, 25) + timedelta(offset) for offset in range(7)]
    result_df = create_dataframe(
        spark, "day date", [(day,) for day in [*days, None]]
    ).select("day", clock.month_name(col("day")), clock.weekday_name(col("day")))
    expected = {(day, f"{day:%B}", f"{day:%A}") for day in days} | {(None, None, None)}
    assert set(map(tuple, result_df.collect())) == expected
    result_df.explain(extended=True)
    assert "date_format" not in capsys.readouterr().out
