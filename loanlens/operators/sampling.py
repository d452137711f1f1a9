"""Seeded random samples of an exact size, drawn without sorting or shuffling the rows."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.draws import SeededRandom

# Each pass extends the hash prefix by up to 12 bits, so a histogram has at most 4,096 bins per unresolved cutoff.
_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass(frozen=True)
class Sample:
    """A sample: the ``sizes`` of its parts, and an expression for a row's ``part`` number (null if not sampled)."""

    sizes: tuple[int, ...]
    part: Column

    @property
    def picked(self) -> Column:
        """True for sampled rows and false otherwise."""
        return self.part.isNotNull()


def draw_sample(
    df: DataFrame,
    *,
    seed: int,
    share: float | None = None,
    count: int | None = None,
    parts: int = 1,
    row_key: str = "row_id",
) -> Sample:
    """Sample a fraction ``share`` of the rows (rounded half to even) or ``count`` rows (all, if there are fewer).

    Each row's unique ``row_key`` is hashed with the seed, and the lowest hashes are selected. Histograms of the
    hashes locate the cutoffs, which takes two scans of the key for a million rows and four for a trillion.
    The sizes of the ``parts`` differ by at most one, and earlier parts are never smaller.
    """
    if (share is None) == (count is None):
        raise ValueError("give either a share or a count")
    if parts < 1 or (count or 0) < 0 or not 0 <= (share or 0) <= 1:
        raise ValueError(
            "need at least one part, and a share from 0 to 1 or a count of 0 or more"
        )

    row_hash = SeededRandom(seed, [row_key]).bits("sample")
    hashes = df.select(row_hash.alias("ticket"))
    histogram = _build_prefix_histogram(hashes, _SHIFTS[0])
    row_count = sum(histogram.values())
    sample_size = (
        min(count, row_count)
        if share is None
        else round(Fraction(str(share)) * row_count)
    )
    part_sizes = tuple(
        sample_size // parts + (index < sample_size % parts) for index in range(parts)
    )

    end_ranks = list(accumulate(part_size for part_size in part_sizes if part_size))
    part = F.lit(None).cast("int")
    for part_number, cutoff in enumerate(
        _find_rank_cutoffs(hashes, histogram, end_ranks), 1
    ):
        part = F.coalesce(part, F.when(row_hash <= cutoff, part_number))
    return Sample(part_sizes, part)


class _HashRange(NamedTuple):
    """An inclusive hash range, with the counts of hashes under ``first`` (``below``) and through ``last`` (``up_to``)."""

    first: int
    last: int
    below: int
    up_to: int


def _build_prefix_histogram(hashes: DataFrame, shift: int) -> dict[int, int]:
    """Return the row count per hash prefix, in ascending prefix order."""
    return dict(sorted(hashes.groupBy(F.shiftright("ticket", shift)).count().collect()))


def _find_bin_for_rank(
    rank: int, search_range: _HashRange, histogram: dict[int, int], shift: int
) -> _HashRange:
    """Return the histogram bin containing the hash with this rank, which must lie within ``search_range``."""
    rows_below = search_range.below
    for prefix, row_count in histogram.items():
        if prefix << shift >= search_range.first:
            if rows_below + row_count >= rank:
                return _HashRange(
                    prefix << shift,
                    ((prefix + 1) << shift) - 1,
                    rows_below,
                    rows_below + row_count,
                )
            rows_below += row_count
    raise RuntimeError("the rows changed while the sample was being drawn")


def _find_rank_cutoffs(
    hashes: DataFrame, histogram: dict[int, int], ranks: list[int]
) -> list[int]:
    """Return a cutoff per rank with exactly that many hashes at or below it, starting from the coarsest ``histogram``."""
    full_range = _HashRange(-(2**63), 2**63 - 1, 0, sum(histogram.values()))
    ranges = {
        rank: _find_bin_for_rank(rank, full_range, histogram, _SHIFTS[0])
        for rank in ranks
    }
    finer_shifts = iter(_SHIFTS[1:])
    while unresolved := {
        rank: hash_range
        for rank, hash_range in ranges.items()
        if hash_range.up_to > rank
    }:
        shift = next(finer_shifts, None)
        if shift is None:
            raise ValueError(
                "the row key has repeated values, so no sample has exactly this size"
            )
        range_filter = " OR ".join(
            f"ticket BETWEEN {hash_range.first} AND {hash_range.last}"
            for hash_range in unresolved.values()
        )
        histogram = _build_prefix_histogram(hashes.filter(range_filter), shift)
        ranges |= {
            rank: _find_bin_for_rank(rank, hash_range, histogram, shift)
            for rank, hash_range in unresolved.items()
        }
    return [ranges[rank].last for rank in ranks]
