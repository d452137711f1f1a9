"""Governance report: a single HTML page summarising a data quality run and the portfolio.

Table rows are rendered by Spark and streamed to the file one partition at a time, so tables inflated by invalid
code values are written in full without being collected into memory.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html import escape

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanlens.functions.numbers import to_plain_string_sql
from loanlens.portfolio.summaries import get_latest_days
from loanlens.quality.counting import RESULT_COLUMNS
from loanlens.quality.grading import compute_run_status
from loanlens.quality.suite import Run
from loanlens.sources import files

logger = logging.getLogger(__name__)

_STYLE = """<style>
body { font: 15px/1.5 system-ui, sans-serif; color: #1f2933; max-width: 76rem; margin: 2rem auto; }
table { border-collapse: collapse; width: 100%; font-variant-numeric: tabular-nums; }
th, td { padding: .3rem .6rem; border-bottom: 1px solid #d9dee3; text-align: left; vertical-align: top; }
td { white-space: pre-wrap; overflow-wrap: anywhere; }
.number { text-align: right; white-space: nowrap; }
.PASS, .WARN, .FAIL { font-weight: 600; }
.PASS { color: #176b3a; }
.WARN { color: #8a5a00; }
.FAIL { color: #b3261e; }
</style>"""


@dataclass(frozen=True)
class Report:
    """Output path and summary metrics of a generated report."""

    path: str
    overall: str
    pass_count: int
    warn_count: int
    fail_count: int
    total_checks: int
    risk_tier_rows: int
    sector_rows: int
    recent_day_rows: int


def write_report(
    results: DataFrame, portfolio: Mapping[str, DataFrame], run: Run, folder: str
) -> Report:
    """Write the report to ``<folder>/dq_report_<run timestamp>.html``.

    :param results: the run's check results. They are read twice, so they should already be persisted.
    :param portfolio: the datasets returned by :func:`loanlens.reporting.dashboard.get_portfolio_datasets`.
    """
    run_status = compute_run_status(results).first()
    checks = _Section("Check results", results.select(*RESULT_COLUMNS, "details"))
    tiers = _Section("Active loans by risk rating", portfolio["risk_tier_summary"])
    sorted_exposure = portfolio["sector_exposure"].orderBy(
        F.desc("total_exposure"), "sector", "region"
    )
    sectors = _Section("Active exposure by sector and region", sorted_exposure)
    days = _Section(
        "Latest origination days", get_latest_days(portfolio["daily_portfolio"])
    )

    path = f"{folder}/dq_report_{run.checked_at:%Y%m%d_%H%M%S}.html"
    files.write_lines(
        results.sparkSession,
        path,
        _render_page(run, run_status, [checks, tiers, sectors, days]),
    )
    logger.info("Run %s is %s; see %s", run.run_id, run_status.overall, path)
    return Report(
        path, *run_status, tiers.rows_shown, sectors.rows_shown, days.rows_shown
    )


@dataclass
class _Section:
    title: str
    table: DataFrame
    rows_shown: int = 0

    def lines(self) -> Iterator[str]:
        yield f"<h2>{self.title}</h2>"
        columns = self.table.dtypes
        cells = ", ".join(_cell_sql(name, dtype) for name, dtype in columns)
        for (row,) in self.table.selectExpr(
            f"concat('<tr>', {cells}, '</tr>')"
        ).toLocalIterator():
            if self.rows_shown == 0:
                headings = "".join(
                    f"<th{_alignment_attribute(dtype)}>{escape(name)}</th>"
                    for name, dtype in columns
                )
                yield f"<table><thead><tr>{headings}</tr></thead><tbody>"
            self.rows_shown += 1
            yield row
        yield "</tbody></table>" if self.rows_shown else "<p>No data.</p>"


def _render_page(run: Run, run_status: Row, sections: list[_Section]) -> Iterator[str]:
    title = f"Data quality of {escape(run.table_name)}"
    yield f'<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>{title}</title>'
    yield f"{_STYLE}</head><body><h1>{title}</h1>"
    yield f"<p>Run {escape(run.run_id)} at {run.checked_at:%Y-%m-%d %H:%M:%S} UTC</p>"
    yield f'<h2>Overall verdict: <span class="{run_status.overall}">{run_status.overall}</span></h2>'
    yield (
        f"<p>{run_status.total_checks} checks: {run_status.pass_count} passed, {run_status.warn_count} warned,"
        f" {run_status.fail_count} failed.</p>"
    )
    for section in sections:
        yield from section.lines()
    yield "</body></html>"


def _alignment_attribute(dtype: str) -> str:
    return ' class="number"' if dtype in ("int", "bigint", "double") else ""


def _cell_sql(column: str, dtype: str) -> str:
    text = f"coalesce({to_plain_string_sql(column, dtype)}, '')"
    for character in '&<>"':
        text = f"replace({text}, '{character}', '{escape(character)}')"
    opening_tag = (
        f"""'<td class="', {text}, '">'"""
        if column == "status"
        else f"'<td{_alignment_attribute(dtype)}>'"
    )
    return f"{opening_tag}, {text}, '</td>'"
