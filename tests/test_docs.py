"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from loanlens.registry import QUERIES
from tests.support import data_dir

ROOT = Path(__file__).parents[1]


def test_all_queries_are_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (ROOT / "docs" / "queries.md").read_text("utf-8"),
        re.MULTILINE,
    )
    assert documented_queries == list(QUERIES)


def test_readme_example_runs(spark, folder, monkeypatch, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text("utf-8"), re.DOTALL
    )
    paths = {
        '"/data/raw_loans.parquet"': f"{data_dir('sf0.001')}/raw_loans.parquet",
        '"/data/quality"': folder,
    }
    for placeholder, path in paths.items():
        example = example.replace(placeholder, repr(path))
    monkeypatch.setattr("loanlens.session.start_session", lambda: spark)
    exec(example, {})
    assert "OVERDRAFT_LIMIT" in capsys.readouterr().out
