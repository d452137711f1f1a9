"""NaN handling and exact decimal aggregation.

Reported metrics use each double's decimal string representation and round the exact result half away from
zero. A floating-point sum would depend on row order and could round incorrectly at half-cent boundaries.
"""

import math
from dataclasses import astuple, dataclass, fields
from decimal import Decimal
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.sql import literal, quoted

# A sum of 21-bit limbs fits in a bigint for up to four trillion rows.
_LIMB_BITS = 21
_BIGINT_DIGITS = 18
_FACTOR_SCALE = 20
# A double with at least this many integer digits has no fractional part.
_DOUBLE_DIGITS = 17
_INTEGER_PART_TYPE = "DECIMAL(38, 0)"
_FRACTION_TYPE = "DECIMAL(35, 19)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column; Spark orders NaN above all other numbers."""
    dtypes = df.dtypes
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in dtypes
        )
    )


def is_finite(value: Column) -> Column:
    """Return whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def log_bucket_sql(value: str, step: float = 0.01) -> str:
    """Return SQL that rounds a numeric expression to the nearest logarithmic bucket, with relative spacing ``step``.

    Counting rows per bucket gives a histogram of bounded size that is independent of row order. Its quantiles
    have a relative error of at most half a step, as in DDSketch (Masson, Rim and Lee, 2019).
    """
    return f"(sign({value}) * coalesce(exp(rint(ln(abs({value})) / {literal(step)}) * {literal(step)}), 0D))"


def to_plain_string_sql(column: str, dtype: str) -> str:
    """Return SQL that casts a column to string, writing doubles in plain notation (12345678.9, not 1.23456789E7)."""
    value = quoted(column)
    if dtype != "double":
        return f"STRING({value})"
    return f"IF(contains(STRING({value}), 'E'), format_number({value}, '0.0{'#' * 30}'), STRING({value}))"


@dataclass(frozen=True)
class NumericColumn:
    """A double column with its typical maximum number of decimal ``places`` and integer ``digits``."""

    column: str
    places: int
    digits: int

    @property
    def fits_sql(self) -> str:
        """SQL predicate that checks whether the value is within the expected magnitude."""
        return f"abs({quoted(self.column)}) < 1e{self.digits}"


AMOUNT = NumericColumn("loan_amount", places=2, digits=13)
EXPOSURE = NumericColumn("exposure_at_default", places=2, digits=13)
PD = NumericColumn("pd_score", places=6, digits=3)
LGD = NumericColumn("lgd_score", places=4, digits=3)
FAILURE_RATE = NumericColumn("failure_rate", places=6, digits=3)


@dataclass(frozen=True)
class Total:
    """SQL expressions for an exact sum and the metrics derived from it.

    No decimal type holds both 38 integer digits and a fractional part, so the sum is split into ``whole`` and ``fraction``.
    ``whole`` is null only when a value or the sum overflows every decimal type: at infinity, or from 1e38 on. The
    floating-point sum ``rough`` is then used as a fallback. ``count`` is the number of values.
    """

    whole: str
    fraction: str
    rough: str
    count: str

    @classmethod
    def in_column(cls, column: str) -> Self:
        """Reference the :meth:`subtotal` stored in each row. Its fields are plain columns, which keeps planning fast."""
        return cls(*(f"{quoted(column)}.{field.name}" for field in fields(cls)))

    @classmethod
    def of_subtotals(cls, column: str) -> Self:
        """Aggregate a column of :meth:`subtotal` values."""
        integer_part, fraction, float_sum, count = astuple(cls.in_column(column))
        integer_sum = f"IF(count({integer_part}) = count({float_sum}), try_sum({integer_part}), NULL)"
        return cls(
            integer_sum,
            f"CAST(sum({fraction}) AS {_FRACTION_TYPE})",
            f"sum({float_sum})",
            f"sum({count})",
        )

    def subtotal(self) -> Column:
        """Return the unrounded sum as a partial aggregate that :meth:`of_subtotals` can merge."""
        return F.expr(
            f"struct({self.whole} AS whole, {self.fraction} AS fraction, {self.rough} AS rough, {self.count} AS count)"
        )

    def rounded(self, scale: int) -> Column:
        """Return the sum as a double, rounded to ``scale`` decimal places; null if there are no values."""
        return _round_sum(self.whole, self.fraction, self.rough, scale)

    def mean(self, scale: int, *, percent: bool = False) -> Column:
        """Return the mean as a double, optionally as a percentage, rounded to ``scale`` decimal places."""
        remainder = f"CAST(try_mod({self.whole}, {self.count}) AS DECIMAL(16, 0))"
        integer_part = f"try_divide({self.whole} - {remainder}, {self.count})"
        fraction = f"try_divide({remainder} + {self.fraction}, {self.count})"
        float_mean = f"try_divide({self.rough}, {self.count})"
        return _round_sum(
            integer_part,
            fraction,
            float_mean,
            *((scale + 2, 100) if percent else (scale, 1)),
        )

    def exceeds(self, limit: int) -> Column:
        """Return whether the unrounded sum exceeds ``limit``; null if there are no values."""
        return F.expr(
            f"coalesce(try_subtract({limit}, {self.whole}) < ceil({self.fraction}), {self.rough} > {limit})"
        )


def exact_sum(*factors: NumericColumn) -> Total:
    """Return the exact sum of a column, or of a product of columns. Nulls are ignored.

    Casting every double to a decimal makes aggregation about ten times slower, so values within the expected magnitude
    and scale are summed as scaled integers, and only the rest as decimals. Those retain 19 decimal places, or 17 in a
    product, and at least 6 if a factor is unusually large.
    """
    value = " * ".join(quoted(factor.column) for factor in factors)
    use_fast_path = " AND ".join(
        [
            *(factor.fits_sql for factor in factors),
            _fits_fixed_point_sql(factors, value),
        ]
    )
    fast_sum = _limb_sum_sql(factors, use_fast_path)
    decimals = _decimal_products_sql(factors)
    int_part = f"coalesce({', '.join(f'CAST(floor({expr}) AS {_INTEGER_PART_TYPE})' for expr in decimals)})"
    frac_part = f"coalesce({', '.join(f'CAST(pmod({expr}, 1) AS {_FRACTION_TYPE})' for expr in decimals)})"
    int_sum, frac_sum = (
        f"coalesce(try_sum(IF(NOT ({use_fast_path}), {part}, NULL)), 0)"
        for part in (int_part, frac_part)
    )
    all_representable = (
        f"every(IF({value} IS NULL, NULL, {use_fast_path} OR {int_part} IS NOT NULL))"
    )
    return Total(
        whole=f"IF({all_representable}, try_add(floor({fast_sum}), {int_sum}), NULL)",
        fraction=f"CAST(pmod({fast_sum}, 1) + CAST({frac_sum} AS {_FRACTION_TYPE}) AS {_FRACTION_TYPE})",
        rough=f"sum({value})",
        count=f"count({value})",
    )


def _round_sum(
    integer_part: str, fraction: str, fallback: str, scale: int, multiplier: int = 1
) -> Column:
    """Round a sum to a double. A sum too large to combine with its fraction has no decimal places as a double anyway."""
    exact = f"round(try_cast({integer_part} AS DECIMAL({_DOUBLE_DIGITS}, 0)) + {fraction}, {scale}) * {multiplier}"
    nearest_integer = (
        f"DOUBLE(try_add({integer_part}, round({fraction}))) * {multiplier}"
    )
    return F.expr(
        f"coalesce(DOUBLE({exact}), {nearest_integer}, round({fallback}, {scale}) * {multiplier})"
    )


def _decimal_products_sql(factors: tuple[NumericColumn, ...]) -> list[str]:
    """Return SQL for the product as a high-scale decimal and as a wide-range decimal. Each is null on overflow."""
    if len(factors) == 1:
        candidate_types = [
            [f"DECIMAL({_DOUBLE_DIGITS + _FACTOR_SCALE}, {_FACTOR_SCALE})"],
            [_INTEGER_PART_TYPE],
        ]
    else:
        narrow_types = [
            f"DECIMAL({factor.digits + _FACTOR_SCALE}, {_FACTOR_SCALE})"
            for factor in factors
        ]
        candidate_types = [
            narrow_types,
            [f"DECIMAL(38, {_FACTOR_SCALE - factor.digits})" for factor in factors],
        ]
    casts = (
        (
            f"try_cast({quoted(factor.column)} AS {dtype})"
            for factor, dtype in zip(factors, dtypes, strict=True)
        )
        for dtypes in candidate_types
    )
    return [reduce("try_multiply({}, {})".format, terms) for terms in casts]


def _scaled_integer_sql(factor: NumericColumn) -> str:
    return f"rint({quoted(factor.column)} * 1e{factor.places})"


def _fits_fixed_point_sql(factors: tuple[NumericColumn, ...], value: str) -> str:
    """Return a SQL predicate that checks whether the product is exactly representable as a scaled bigint."""
    is_lossless = [
        f"{_scaled_integer_sql(factor)} / 1e{factor.places} = {quoted(factor.column)}"
        for factor in factors
    ]
    scale = sum(factor.places for factor in factors)
    return " AND ".join([*is_lossless, f"abs({value}) < 9e{_BIGINT_DIGITS - scale}"])


def _limb_sum_sql(factors: tuple[NumericColumn, ...], condition: str) -> str:
    """Return SQL for the decimal sum of the values matching ``condition``, split into limbs to avoid overflow."""
    scale = sum(factor.places for factor in factors)
    bits = min(
        (10 ** (scale + sum(factor.digits for factor in factors))).bit_length(), 63
    )
    scaled_value = f"IF({condition}, {' * '.join(f'BIGINT({_scaled_integer_sql(factor)})' for factor in factors)}, 0L)"
    terms = []
    for shift in range(0, bits, _LIMB_BITS):
        limb = f"shiftright({scaled_value}, {shift})"
        if shift + _LIMB_BITS < bits:
            limb = f"{limb} & {2**_LIMB_BITS - 1}"
        terms.append(
            f"CAST(sum({limb}) AS DECIMAL(19, 0)) * {Decimal(2**shift).scaleb(-scale):f}BD"
        )
    return " + ".join(terms)
