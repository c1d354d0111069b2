"""Test every query that has a SQL equivalent against that SQL run in DuckDB."""

import re
from pathlib import Path

import pytest

from cabtally.queries.catalog import discover_queries
from cabtally.queries.portable_sql import load_statements
from tests.comparison import assert_same_rows, run_sql
from tests.metrics import capture_query_plans

QUERIES = discover_queries()
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    results = []
    plans = capture_query_plans(
        spark, lambda: results.append(QUERIES[name](spark, awkward_dir).toArrow())
    )

    (actual,) = results
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(STATEMENTS[name], awkward_dir))
    assert "Scan" in plans
    assert not re.search(
        "EvalPython|InArrow|InPandas|StateStore|Cartesian|NestedLoop", plans
    )


def test_every_query_is_documented():
    index = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")

    assert all(query.__doc__ for query in QUERIES.values())
    assert re.findall(r"^- `(\w+)`", index, re.MULTILINE) == list(QUERIES)
