"""Small input tables covering the edge cases the schemas allow. All data, including corrupt text, is synthetic.

The tables contain skewed keys (a third of the rows share one), boundary values and tied timestamps. Each table
is shuffled across several files so that streams deliver its rows out of order.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from loanlens.codes import CURRENCIES, LOAN_TYPES, RATINGS, REGIONS, SECTORS
from loanlens.schemas import LOAN_ATTRIBUTES, LOAN_COLUMNS, TABLES
from tests.support import NAN, arrow_table

_FILES_PER_TABLE = 3
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "it's",
    "{n}",
    "\\",
    "Ａ",
    "\U0001f600",
    "<b>",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-02-30",
    "0000-01-01",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05\n",
    "05/01/2024",
]
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    -0.01,
    1.005,
    2.675,
    -1.005,
    1e6,
    5e6,
    123456789012.34,
    0.001,
]
_EDGE_CASE_SCORES = [
    None,
    NAN,
    0.0,
    -0.0,
    1.0,
    0.05,
    0.049999,
    -0.1,
    1.1,
    45.5,
    0.00005,
    0.002,
    0.1,
]

# DST starts in New York on this day: clocks skip from 02:00 to 03:00.
_FEED_START = datetime(2025, 3, 9)


def write_empty_tables(data_dir: Path) -> str:
    for name, schema in TABLES.items():
        pq.write_table(arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    loans = [{**_generate_loan(rng, ids=500), "row_id": 3 * i - 50} for i in range(900)]
    tables = {
        "raw_loans": loans,
        "loan_snapshots": _generate_snapshots(rng),
        "loan_changes": _generate_changes(rng),
        "loan_extracts": _generate_extracts(rng, loans),
        "dq_results": _generate_history(rng),
        "dq_rules": _generate_rules(rng),
        "borrowers": _generate_borrowers(rng),
        "fx_rates": _generate_rates(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(_FILES_PER_TABLE):
            table = arrow_table(rows[part::_FILES_PER_TABLE], TABLES[name])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def _maybe_edge_case(
    rng: random.Random, value, edge_cases: list, keep_probability: float = 0.9
):
    return value if rng.random() < keep_probability else rng.choice(edge_cases)


def _random_code(rng: random.Random, codes) -> str | None:
    code = rng.choice(codes)
    return _maybe_edge_case(
        rng,
        code,
        [
            *_EDGE_CASE_STRINGS,
            code.lower(),
            f"\t{code}\xa0",
            f"{code}\n",
            code.replace("S", "ſ"),
        ],
    )


def _random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 7 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _generate_loan(rng: random.Random, ids: int) -> dict:
    origination_date = date(2025, 4, 1) + timedelta(rng.randrange(150))
    maturity_date = origination_date + timedelta(
        _maybe_edge_case(rng, rng.randrange(4500), [0, -1, 1])
    )
    return {
        "loan_id": _maybe_edge_case(
            rng,
            f"{_random_skewed_key(rng, ids):08X}-ABC",
            [None, "", "00000007-abc", "00000007-ABC\n"],
        ),
        "customer_id": _maybe_edge_case(
            rng,
            f"CUST{_random_skewed_key(rng, 220)}",
            [None, "", "cust7", "CUST", "CUST٧"],
        ),
        "loan_amount": _maybe_edge_case(
            rng,
            round(rng.lognormvariate(12, 1), rng.choice([-5, 2])),
            _EDGE_CASE_AMOUNTS,
            0.8,
        ),
        "loan_type": _random_code(rng, LOAN_TYPES[:3]),
        "risk_rating": _random_code(rng, RATINGS),
        "pd_score": _maybe_edge_case(
            rng,
            round(rng.uniform(0, 0.1), rng.choice([2, 6, 8])),
            _EDGE_CASE_SCORES,
            0.8,
        ),
        "lgd_score": _maybe_edge_case(
            rng, round(rng.random(), rng.choice([1, 4])), _EDGE_CASE_SCORES
        ),
        "exposure_at_default": _maybe_edge_case(
            rng, round(rng.uniform(0, 1e6), 2), _EDGE_CASE_AMOUNTS
        ),
        "region": _random_code(rng, REGIONS[:2]),
        "origination_date": _maybe_edge_case(
            rng, str(origination_date), [*_EDGE_CASE_DATES, "2024-02-29", "2025-06-30"]
        ),
        "maturity_date": _maybe_edge_case(
            rng,
            str(maturity_date),
            [*_EDGE_CASE_DATES, "9999-12-31", "0001-01-01", "2025-07-31"],
        ),
        "status": _random_code(
            rng, ["ACTIVE", "ACTIVE", "ACTIVE", "WATCHLIST", "DEFAULTED", "REPAID"]
        ),
        "sector": _random_code(rng, SECTORS[:3]),
        "currency": _random_code(rng, CURRENCIES[:4]),
        "loaded_at": _maybe_edge_case(
            rng,
            "2025-06-30 23:59:59",
            [*_EDGE_CASE_DATES, "2025-06-30 24:00:00", "2025-02-29 10:00:00"],
        ),
    }


def _generate_snapshots(rng: random.Random) -> list[dict]:
    snapshot_dates = [date(2024, 1, 31) + timedelta(40 * i) for i in range(10)]
    base_loans = [_generate_loan(rng, ids=300) for _ in range(120)]
    rows = [
        {
            **loan,
            **_maybe_edge_case(
                rng, {}, [{**_generate_loan(rng, ids=1), "loan_id": loan["loan_id"]}]
            ),
            "as_of_date": as_of,
        }
        for as_of in snapshot_dates
        for loan in base_loans
        if rng.random() < 0.95
    ]
    rows.append(
        {
            **_generate_loan(rng, ids=1),
            "loan_id": None,
            "as_of_date": snapshot_dates[1] + timedelta(1),
        }
    )
    rng.shuffle(rows)
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows)]


def _generate_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(5000), 700):
        changed_at = _FEED_START + timedelta(
            minutes=30 * _random_skewed_key(rng, 150),
            microseconds=_maybe_edge_case(rng, 0, [1, -1]),
        )
        change_type = rng.choice(
            ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete"]
        )
        loan = _generate_loan(rng, ids=80) | _maybe_edge_case(
            rng, {}, [{"risk_rating": "A", "status": None, "loan_amount": NAN}], 0.6
        )
        rows.append(
            {
                **(
                    _maybe_edge_case(rng, {"loan_id": loan["loan_id"]}, [loan])
                    if change_type == "DELETE"
                    else loan
                ),
                "change_id": change_id,
                "change_type": change_type,
                "source_system": rng.choice(["ledger", "ledger", "Ledger", "desk", ""]),
                "changed_at": changed_at,
                "arrived_at": changed_at
                + timedelta(
                    seconds=rng.choice([0, -0.5, 5, 3600, 3600.9, 3601, 90000])
                ),
            }
        )
    return rows + [rows[0]] * 350 + rng.sample(rows, 100)


def _generate_extracts(rng: random.Random, loans: list[dict]) -> list[dict]:
    def format_csv_field(value) -> str:
        text = "" if value is None or value != value else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if rng.random() < 0.1 or set(text) & set('",')
            else text
        )

    layouts = [
        LOAN_COLUMNS,
        sorted(LOAN_COLUMNS),
        ["note", "loan_id", "", "pd_score", "loan_id", "Sector", "note", "a,b"],
        LOAN_ATTRIBUTES,
        ["loan_id"],
    ]
    files = {
        "empty header": ["", "x"],
        "broken header": ['loan_id,"', "a,b"],
        "only header": ['"loan_id",x'],
    }
    for i, columns in enumerate(layouts):
        lines = [",".join(map(format_csv_field, columns))]
        for loan in rng.sample(loans, 300 if i == 0 else 80):
            overrides = _maybe_edge_case(
                rng,
                {},
                [
                    {"loan_amount": malformed}
                    for malformed in ("1,250.00", "n/a", "1.", ".5", "+1", "1\n")
                ],
            )
            line = ",".join(
                format_csv_field((loan | overrides).get(name, "x")) for name in columns
            )
            lines.append(
                _maybe_edge_case(
                    rng,
                    line,
                    [
                        "",
                        '""',
                        line + ",",
                        line + '"',
                        line[:30],
                        '"a"b' + line,
                        lines[0],
                    ],
                )
            )
        files[f"file {i}"] = lines
    return [
        {"file_name": name, "line_no": 2 * i + 5, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in [
        "00123456",
        "12345E10",
        "Ａ",
        "\U0001f600",
        *(f"{rng.getrandbits(32):08X}" for _ in range(200)),
    ]:
        table_name = rng.choice(["raw_loans", "raw_loans", "book_1", "book_2"])
        started_at = datetime(2025, 1, 31, 23, 59, 59) + timedelta(rng.randrange(70))
        for column in ("loan_id", "pd_score", "status", "status"):
            records_checked = _maybe_edge_case(rng, 128, [None, 0, -1, 100])
            records_failed = _maybe_edge_case(
                rng, rng.choice([0, 0, 1, 2]), [None, 5, 40]
            )
            row = {
                "run_id": run_id,
                "check_name": "NULL_COMPLETENESS",
                "table_name": table_name,
                "column_name": column,
                "status": _maybe_edge_case(
                    rng,
                    rng.choice(["PASS", "WARN", "FAIL"]),
                    ["ERROR", "WARN ", "fail"],
                ),
                "records_checked": records_checked,
                "records_failed": records_failed,
                "failure_rate": _maybe_edge_case(
                    rng, round((records_failed or 0) / 128, 6), [NAN, 0.01005, 0.000025]
                ),
                "details": _maybe_edge_case(
                    rng, "nothing to report", _EDGE_CASE_STRINGS, 0.5
                ),
                "checked_at": started_at + timedelta(seconds=rng.randrange(2)),
            }
            rows.append(
                {
                    name: _maybe_edge_case(rng, value, [None], 0.98)
                    for name, value in row.items()
                }
            )
    return (
        rows
        + [rows[-1] | {"status": "FAIL", "checked_at": datetime(2025, 6, 1)}] * 400
        + rng.sample(rows, 60)
    )


def _generate_rules(rng: random.Random) -> list[dict]:
    scopes = [
        (None, None),
        (None, "x"),
        ("status", "ACTIVE"),
        ("status", None),
        ("pd_score", "1"),
        ("absent", "x"),
    ]
    rules = []
    for rule_id in range(150):
        scope_column, scope_value = rng.choice(
            [*scopes, *scopes[:3], ("sector", rng.choice(_EDGE_CASE_STRINGS))]
        )
        rules.append(
            {
                "rule_id": rule_id - 3,
                "check_name": rng.choice(["RULE", "it's ${env:HOME}, really"]),
                "rule_kind": _maybe_edge_case(
                    rng,
                    rng.choice(["NOT_NULL", "RANGE", "LENGTH", "IN_SET"]),
                    ["UNIQUE", "range"],
                ),
                "column_name": rng.choice(
                    ["row_id", "loan_id", "sector", "sector", "pd_score", "SECTOR"]
                ),
                "min_value": rng.choice([None, NAN, 0.0, 0.05, 1.5]),
                "max_value": rng.choice([None, NAN, 1.0, 9.0]),
                "allowed_values": rng.choice(
                    [None, [], [None], list(SECTORS), _EDGE_CASE_STRINGS]
                ),
                "scope_column": scope_column,
                "scope_value": scope_value,
                "warn_rate": rng.choice([None, NAN, 0.0, 0.5]),
                "fail_rate": rng.choice([None, 0.0, 0.9]),
            }
        )
    return rules


def _generate_borrowers(rng: random.Random) -> list[dict]:
    def choose_parent_id(customer_no: int) -> str | None:
        if customer_no >= 130:
            return f"CUST{customer_no - 1}"
        if customer_no >= 100:
            return f"CUST{customer_no + 1 if customer_no < 129 else 114}"
        return rng.choice(
            [
                None,
                "",
                "CUST7",
                "CUST7",
                "CUST999",
                f"CUST{customer_no}",
                f"CUST{rng.randrange(200)}",
            ]
        )

    return [
        {
            "customer_id": f"CUST{customer_no}",
            "legal_name": _maybe_edge_case(
                rng,
                f"Firm {customer_no // 2}",
                [None, " ", "n/a", "N / A", "\xe9", "\xc9", "R5"],
                0.8,
            ),
            "registration_no": _maybe_edge_case(
                rng, f"r {(customer_no + 1) // 2}", [None, ""]
            ),
            "parent_customer_id": choose_parent_id(customer_no),
            "sector": _random_code(rng, SECTORS[:3]),
        }
        for customer_no in range(200)
    ]


def _generate_rates(rng: random.Random) -> list[dict]:
    return [
        {
            "currency": rng.choice(["USD", "GBP", "EUR", "eur"]),
            "rate_date": date(2025, 4, 20) + timedelta(10 * rng.randrange(9)),
            "usd_per_unit": _maybe_edge_case(
                rng, rng.uniform(0.5, 2), [None, NAN, 0.0, -1.0], 0.7
            ),
            "published_at": datetime(2025, 8, rng.randint(1, 2)),
        }
        for _ in range(50)
    ]
