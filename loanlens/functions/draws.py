"""Deterministic random numbers derived from a seed, a stream name and a row's key.

``rand`` and ``DataFrame.sample`` depend on row order and partitioning. These values don't, so they are
reproducible across task retries and cluster sizes. Different streams are independent.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.sql import literal, format_literals, quoted

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class SeededRandom:
    """Seeded random generator that produces one value per distinct combination of the ``keys`` columns."""

    seed: int
    keys: Sequence[str] = ("row_id",)

    def bits(self, stream: str) -> Column:
        """Return 64 random bits. Distinct values of a single bigint key never collide."""
        return F.expr(self._bits_sql(stream))

    def uniform(self, stream: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly between ``low`` and ``high``; with the default bounds the result is never 0 or 1."""
        random_bits = (
            f"shiftrightunsigned({self._bits_sql(stream)}, {64 - _UNIFORM_BITS})"
        )
        return F.expr(
            f"{literal(low)} + {literal(high - low)} * (({random_bits} + 0.5D) / {2**_UNIFORM_BITS})"
        )

    def integer(self, stream: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        return F.expr(f"INT({low} + pmod({self._bits_sql(stream)}, {high - low + 1}))")

    def choice(self, stream: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return F.expr(f"array({format_literals(values)})")[
            self.integer(stream, 0, len(values) - 1)
        ]

    def normal(self, stream: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{stream} radius")))
        return radius * F.cos(self.uniform(f"{stream} angle", high=math.tau))

    def _bits_sql(self, stream: str) -> str:
        return f"xxhash64(xxhash64({self.seed}L, {literal(stream)}), {', '.join(map(quoted, self.keys))})"
