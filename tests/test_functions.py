"""Test column expressions against plain Python reference results."""

import math
import random
import statistics
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlens.codes import RATINGS
from loanlens.functions.dates import (
    is_timestamp_sql,
    parse_date,
    seconds_between,
    truncate_to_hour,
)
from loanlens.functions.draws import SeededRandom
from loanlens.functions.numbers import (
    AMOUNT,
    EXPOSURE,
    LGD,
    PD,
    Total,
    exact_sum,
    log_bucket_sql,
    nan_to_null,
)
from loanlens.functions.ratings import notch_sql, rating_sql
from loanlens.functions.sql import literal, quoted
from loanlens.functions.text import ascii_upper_sql, format_mask_sql, trim_sql
from loanlens.sources.tables import create_small_dataframe
from tests.support import NAN, collect_rows


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression on column ``x`` for each input value."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**places + Fraction(1, 2)) / 10**places, value
    )


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text()
        | st.floats(allow_nan=False)
        | st.integers(-(2**62), 2**62)
        | st.booleans(),
        max_size=30,
    )
)
def test_literals_round_trip_through_sql_parser(spark, values):
    values += [
        "it's",
        "back\\slash",
        "${env:HOME}",
        None,
        date(2024, 2, 29),
        datetime(2025, 7, 1, 6, 0, 0, 5),
    ]
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert collect_rows(spark.range(1).toDF("a.b `c`"), quoted("a.b `c`")) == [(0,)]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_date("x"), valid + invalid) == [
        *map(date.fromisoformat, valid),
        *[None] * len(invalid),
    ]


def test_is_timestamp_requires_valid_date_and_time(spark):
    timestamps = [
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00:00",
    ]
    assert evaluate_expression(spark, is_timestamp_sql("x"), timestamps) == [
        True,
        False,
        False,
        False,
    ]


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    start = datetime(2025, 3, 9, 2, 30)
    ends = [start + timedelta(seconds=seconds) for seconds in (3600.9, -0.5)]
    df = create_small_dataframe(
        spark, [(start, end) for end in ends], "start timestamp_ntz, end timestamp_ntz"
    )
    actual = collect_rows(
        df.select(
            truncate_to_hour("start").cast("string"), seconds_between("start", "end")
        )
    )
    assert actual == [("2025-03-09 02:00:00", 3600), ("2025-03-09 02:00:00", -1)]


def test_text_helpers_preserve_non_ascii_letters_and_digits(spark):
    assert evaluate_expression(spark, ascii_upper_sql("x"), ["usd é ſ", "inr"]) == [
        "USD é ſ",
        "INR",
    ]
    assert evaluate_expression(spark, trim_sql("x"), ["\t\xa0 a b\n "]) == ["a b\n"]
    assert evaluate_expression(spark, format_mask_sql("x"), ["Ab-12 ٧é"]) == [
        "Aa-99 ٧é"
    ]


def test_ratings_and_notches_map_to_each_other(spark):
    assert evaluate_expression(spark, notch_sql("x"), [*RATINGS, "aaa", None]) == [
        *range(8),
        None,
        None,
    ]
    assert evaluate_expression(spark, rating_sql("x"), [-1, *range(9)], "int") == [
        None,
        *RATINGS,
        None,
    ]


def test_nan_to_null_replaces_nan_and_preserves_infinity(spark):
    df = create_small_dataframe(
        spark, [(NAN, "NaN"), (math.inf, None)], "x double, text string"
    )
    assert collect_rows(nan_to_null(df)) == [(None, "NaN"), (math.inf, None)]


def test_log_bucket_preserves_sign_and_is_accurate_to_half_a_step(spark):
    values = [0.0, 1.0, 1e-9, 0.0123, -45.6, 7e12]
    assert evaluate_expression(
        spark, log_bucket_sql("x", 0.01), values, "double"
    ) == pytest.approx(values, rel=0.0051, abs=0)


def test_exact_sum_matches_fraction_arithmetic_for_mixed_decimal_places(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.randrange(300),
            *(
                round(rng.uniform(-bound, bound), rng.choice([1, 2, 3, 6, 9]))
                for bound in (1e6, 2, 2, 1e6)
            ),
        )
        for _ in range(1200)
    ]
    schema = "k int, loan_amount double, pd_score double, lgd_score double, exposure_at_default double"
    aggregates = (
        exact_sum(AMOUNT).rounded(2),
        exact_sum(PD).mean(4),
        exact_sum(PD, LGD, EXPOSURE).mean(2),
    )
    for key, *actual in (
        create_small_dataframe(spark, rows, schema)
        .groupBy("k")
        .agg(*aggregates)
        .collect()
    ):
        group = [
            [Fraction(repr(value)) for value in row[1:]]
            for row in rows
            if row[0] == key
        ]
        assert actual == [
            round_half_away_from_zero(sum(row[0] for row in group), 2),
            round_half_away_from_zero(statistics.mean(row[1] for row in group), 4),
            round_half_away_from_zero(
                statistics.mean(math.prod(row[1:]) for row in group), 2
            ),
        ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-1.005, None], -1.01),
        ([9e12, 0.005, -9e12], 0.01),
        ([1e13, *[100.01] * 1000], 10000000100010.0),
        ([1e13, 1.015, 0.01, 0.01, 0.01, -1e13], 1.05),
        ([1e37, 0.125, -1e37], 0.13),
        ([None], None),
        ([1e300, 1.0], 1e300),
        ([1e30, 1.0], 1e30),
        ([math.inf, 1.0], math.inf),
    ],
)
def test_exact_sum_rounds_half_away_from_zero_without_overflow(spark, amounts, total):
    df = create_small_dataframe(spark, enumerate(amounts), "k int, loan_amount double")
    subtotals_df = df.groupBy("k").agg(exact_sum(AMOUNT).subtotal().alias("part"))
    assert df.agg(exact_sum(AMOUNT).rounded(2)).first()[0] == total
    assert subtotals_df.agg(Total.of_subtotals("part").rounded(2)).first()[0] == total


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_stays_exact_beyond_bigint_range(spark, partitions):
    amount_sql = "CASE WHEN id = 0 THEN 0.015 WHEN id <= 200000 THEN 9000000000000.01 ELSE -9e12 END AS loan_amount"
    amounts_df = spark.range(0, 400_001, 1, partitions).selectExpr("id", amount_sql)
    total = exact_sum(AMOUNT)
    assert amounts_df.agg(
        total.rounded(2), total.exceeds(2000), total.exceeds(2001)
    ).first() == (2000.02, True, False)
    positive_df = amounts_df.filter("id BETWEEN 1 AND 200000")
    assert positive_df.agg(total.rounded(2), total.mean(2)).first() == (
        float(18 * 10**17 + 2000),
        9000000000000.01,
    )


def test_mean_of_products_stays_exact_with_out_of_range_factors(spark):
    rows = [
        (5000.5, 0.45, 1e15),
        (5000.5, 0.45, -1e15),
        (0.5, 0.5, 0.06),
        (1e12, 0.5, 1.0),
        (-1e12, 0.5, 1.0),
    ]
    rows += [(0.5, 0.5, 0.06)]
    df = create_small_dataframe(
        spark, rows, "pd_score double, lgd_score double, exposure_at_default double"
    )
    assert df.agg(
        exact_sum(PD, LGD, EXPOSURE).mean(2), exact_sum(PD).mean(4)
    ).first() == (0.01, 1667.0)


def test_random_draws_follow_their_distributions_and_are_uncorrelated(spark):
    rng = SeededRandom(seed=3, keys=["id"])
    sample_size = 40_000
    columns = (
        rng.uniform("a"),
        rng.uniform("b"),
        SeededRandom(4, ["id"]).uniform("a"),
        rng.normal("a"),
    )
    uniform, other_stream, other_seed, normal = zip(
        *spark.range(sample_size).select(*columns).collect(), strict=True
    )
    tolerance = 5 / math.sqrt(sample_size)
    assert 0 < min(uniform) < max(uniform) < 1
    assert statistics.fmean(uniform) == pytest.approx(
        0.5, abs=tolerance / math.sqrt(12)
    )
    assert (statistics.fmean(normal), statistics.stdev(normal)) == pytest.approx(
        (0, 1), abs=tolerance
    )
    assert all(
        abs(statistics.correlation(uniform, other)) < tolerance
        for other in (other_stream, other_seed, normal)
    )
