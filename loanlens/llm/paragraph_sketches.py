"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraphs, in built-in functions.

Each paragraph's digest goes into one cell in each of three subtables (Goodrich and Mitzenmacher, 2011). Subtracting two
sketches cancels the paragraphs that the versions share, however many there are. A cell that is left with one digest
gives it away, and taking that digest out of its other cells frees the next ones. If this peeling gets stuck, the
versions differ in too many paragraphs for the sketch, and it is tried again with more cells.

A sketch is a sorted array of its cells that aren't empty, so building, subtracting and peeling are all one step: add up
entries by cell. Everything happens within a row, and nothing is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.corpus import indices, let, text_or_empty

# A sketch of this many cells nearly always resolves a difference of 50 paragraphs.
DEFAULT_NUM_CELLS = 96
SKETCH_TYPE = "array<struct<cell: int, count: int, digests: bigint, checks: int>>"

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_CELL_FIELDS = ("cell", "count", "digests", "checks")


def hash_paragraphs(text: Column | str, separator: str = r"\n") -> Column:
    """64-bit digests of a text's distinct paragraphs, without the white space around them. Blank ones don't count."""
    paragraphs = F.transform(
        F.split(text_or_empty(text), separator),
        lambda one: F.btrim(one, F.lit(" \t\r\n")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(paragraphs, ""), lambda one: F.xxhash64(one))
    )


def sketch(digests: Column, cells: Column | int = DEFAULT_NUM_CELLS) -> Column:
    """The sketch of a set of digests."""
    return _merge_cell_updates(_build_cell_updates(digests, F.lit(cells), 1))


def sketch_to_fingerprint(cells: Column) -> Column:
    """A sketch as text: its cells in hexadecimal. The sketch of no paragraphs is the empty text."""

    def written(cell: Column) -> Column:
        checks = cell["checks"].cast("long").bitwiseAND(0xFFFFFFFF)
        return F.concat_ws(
            ":",
            F.hex(cell["cell"]),
            F.hex(cell["count"]),
            F.hex(cell["digests"]),
            F.hex(checks),
        )

    return F.concat_ws(" ", F.transform(cells, written))


def from_fingerprint(fingerprint: Column | str) -> Column:
    """The sketch that a fingerprint spells, so that stored fingerprints can be compared without their texts."""

    def cell(parts: Column) -> Column:
        *first, checks = (
            F.conv(parts[at], 16, -10).cast("long") for at in range(len(_CELL_FIELDS))
        )
        return F.struct(*first, F.shiftright(F.shiftleft(checks, 32), 32))

    written = F.array_remove(F.split(fingerprint, " "), "")
    return F.transform(written, lambda one: let(F.split(one, ":"), cell)).cast(
        SKETCH_TYPE
    )


def peel_difference(
    old: Column, new: Column, cells: Column | int = DEFAULT_NUM_CELLS
) -> Column:
    """Subtract two sketches and peel: the ``removed`` and ``added`` digests, and whether they are ``complete``."""

    def alone(table: Column, count: int) -> Column:
        pure = F.filter(
            table,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def progress(table: Column, removed: Column, added: Column) -> Column:
        found = (
            alone(table, 1).alias("next_removed"),
            alone(table, -1).alias("next_added"),
        )
        return F.struct(
            table.alias("table"), removed.alias("removed"), added.alias("added"), *found
        )

    def peel(state: Column, _: Column) -> Column:
        removed = state["next_removed"]
        added = state["next_added"]
        rest = _merge_cell_updates(
            F.concat(
                state["table"],
                _build_cell_updates(removed, F.lit(cells), -1),
                _build_cell_updates(added, F.lit(cells), 1),
            )
        )
        lists = F.concat(state["removed"], removed), F.concat(state["added"], added)
        peeled = let(rest, lambda table: progress(table, *lists))
        return F.when(F.size(removed) + F.size(added) > 0, peeled).otherwise(state)

    def outcome(state: Column) -> Column:
        lists = (F.sort_array(state[name]).alias(name) for name in ("removed", "added"))
        return F.struct(
            *lists,
            (F.size(state["table"]) == 0).alias("complete"),
            F.lit(cells).alias("cells"),
        )

    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    nothing = F.array().cast("array<bigint>")
    # Every pass that finds anything empties a cell, so a pass per cell is enough. The idle ones cost next to nothing.
    return let(
        _merge_cell_updates(F.concat(old, negated)),
        lambda table: F.aggregate(
            table, progress(table, nothing, nothing), peel, outcome
        ),
    )


def build_version_sketch(
    text: Column | str, cells: int = DEFAULT_NUM_CELLS, separator: str = r"\n"
) -> Column:
    """What :func:`difference` needs of a text: its ``sketch``, and its ``digests`` for a larger one."""
    if cells < _NUM_SUBTABLES:
        raise ValueError(f"a sketch has at least {_NUM_SUBTABLES} cells")
    digests = hash_paragraphs(text, separator)
    return let(
        digests,
        lambda own: F.struct(own.alias("digests"), sketch(own, cells).alias("sketch")),
    )


def diff_sketches(old: Column, new: Column, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Compare two results of :func:`version_of`, with four times the cells whenever peeling gets stuck.

    The struct has the fields of :func:`peel_difference`, and ``likeness``: the share of all their paragraphs that both
    versions have. Two texts without paragraphs are alike.
    """

    def retry(last: Column, size: Column) -> Column:
        larger = peel_difference(
            sketch(old["digests"], size), sketch(new["digests"], size), size
        )
        return F.when(last["complete"], last).otherwise(larger)

    def with_likeness(found: Column) -> Column:
        before = F.size(old["digests"])
        share = F.try_divide(
            before - F.size(found["removed"]), before + F.size(found["added"])
        )
        return found.withField("likeness", F.coalesce(share, F.lit(1.0)))

    sizes = [
        size
        for power in range(1, 16)
        if (size := cells * _GROWTH_FACTOR**power) < 2**31
    ]
    return F.aggregate(
        F.lit(sizes),
        peel_difference(old["sketch"], new["sketch"], cells),
        retry,
        with_likeness,
    )


def compare_versions(
    docs: DataFrame,
    *others: str,
    cells: int = DEFAULT_NUM_CELLS,
    separator: str = r"\n",
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and ``<other>_fingerprint`` and ``<other>_difference`` of other columns.

    Null is the empty text. Texts with the same set of paragraphs have the same fingerprint, whatever their order and
    however often they repeat. Each row is treated on its own, so ids and repeated rows don't matter.

    :param separator: the regular expression between paragraphs; by default every line is one.
    """
    fingerprints = {"fingerprint": "text"} | {
        f"{other}_fingerprint": other for other in others
    }
    # Until the last step, the fingerprint columns hold the versions that they are made from.
    versions = docs.withColumns(
        {
            name: build_version_sketch(text, cells, separator)
            for name, text in fingerprints.items()
        }
    )
    own = F.col("fingerprint")
    differences = {
        f"{other}_difference": diff_sketches(own, F.col(f"{other}_fingerprint"), cells)
        for other in others
    }
    written = {
        name: sketch_to_fingerprint(F.col(name)["sketch"]) for name in fingerprints
    }
    return versions.withColumns(differences).withColumns(written)


def _build_cell_updates(digests: Column, cells: Column, count: int) -> Column:
    """What inserting (1) or deleting (-1) the digests adds to their cells."""

    def entry(digest: Column, subtable: int) -> Column:
        slot = F.pmod(
            F.xxhash64(F.lit(subtable), digest), F.floor(cells / _NUM_SUBTABLES)
        ).cast("int")
        return _make_cell(
            slot * _NUM_SUBTABLES + subtable, F.lit(count), digest, F.hash(digest)
        )

    return F.flatten(
        F.transform(
            digests,
            lambda one: F.array(*(entry(one, part) for part in range(_NUM_SUBTABLES))),
        )
    )


def _merge_cell_updates(entries: Column) -> Column:
    """Sum the counts and XOR the digests and checks of entries by cell, and leave out the cells that cancel."""

    def plus(total: Column, entry: Column) -> Column:
        sums = (total[name].bitwiseXOR(entry[name]) for name in ("digests", "checks"))
        return _make_cell(total["cell"], total["count"] + entry["count"], *sums)

    def by_cell(ordered: Column) -> Column:
        def total(starts: Column, start: Column, at: Column) -> Column:
            end = F.coalesce(F.get(starts, at + 1), F.size(ordered))
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), ordered[start], plus
            )

        def starts_a_cell(at: Column) -> Column:
            return ~ordered[at]["cell"].eqNullSafe(F.get(ordered, at - 1)["cell"])

        heads = F.filter(indices(F.size(ordered)), starts_a_cell)
        return let(
            heads,
            lambda starts: F.transform(
                starts, lambda start, at: total(starts, start, at)
            ),
        )

    totals = let(F.sort_array(entries), by_cell)
    return F.filter(totals, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _make_cell(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for name, value in zip(_CELL_FIELDS, values, strict=True))
    )
