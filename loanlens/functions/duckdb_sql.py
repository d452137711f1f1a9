"""Helpers for the DuckDB reference queries in each package's ``duckdb_sql`` module.

The reference queries define expected results in simple single-node SQL, over views named after the input
tables. The tests compare Spark output against them; the jobs themselves never use them.
"""

RATING_SCALE = "['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC', 'D']"


def nan_to_null_sql(table: str) -> str:
    """Return a subquery over a loan table with NaN replaced by null."""
    columns = ("loan_amount", "pd_score", "lgd_score", "exposure_at_default")
    return f"(SELECT * REPLACE ({', '.join(f'{number(name)} AS {name}' for name in columns)}) FROM {table})"


def number(value: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def day(text: str) -> str:
    """Return SQL that parses a string as a date; null unless it is a valid date in exact YYYY-MM-DD format."""
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END"


def grade_sql(rate: str, warn: str = "0.01::DOUBLE", fail: str = "0.05::DOUBLE") -> str:
    """Return SQL that grades a failure rate as PASS, WARN or FAIL."""
    return f"CASE WHEN {rate} < {warn} THEN 'PASS' WHEN {rate} < {fail} THEN 'WARN' WHEN {rate} NOTNULL THEN 'FAIL' END"


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Return SQL for a sorted, comma-separated list of the names whose condition is true."""
    name_exprs = (
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the exact ratio of two integers, rounded half away from zero."""
    scaled_ratio = f"(2 * abs({numerator})::HUGEINT * {10**scale} + {denominator}) // (2 * nullif({denominator}, 0))"
    return f"((sign({numerator}) * ({scaled_ratio}))::DOUBLE / {10**scale})"


def scaled_integer_sql(value: str, scale: int = 8) -> str:
    """Return SQL that converts a double, via its decimal string, to an integer scaled by ``10**scale``."""
    return f"({value}::VARCHAR::DECIMAL(26, {scale}) * {10**scale})::HUGEINT"


def exact_sum_sql(value: str, scale: int) -> str:
    """Return SQL for the rounded sum of doubles, using their decimal string representations."""
    return rounded_ratio_sql(f"sum({scaled_integer_sql(value)})", f"{10**8}", scale)


def exact_mean_sql(value: str, scale: int) -> str:
    """Return SQL for the rounded mean of doubles, using their decimal string representations."""
    return rounded_ratio_sql(
        f"sum({scaled_integer_sql(value)})",
        f"(count({value}) * {10**8}::HUGEINT)",
        scale,
    )
