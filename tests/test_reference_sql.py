"""Every job that has reference SQL returns exactly the rows of that SQL."""

import importlib

import pytest

import oracle

GROUPS = ["logs", "trade", "dimensions", "reports"]
# Columns stamped with the time a row is written; they cannot match.
WRITE_TIME = {"page_view_window_job": ("ts",), "keyword_window_job": ("ts",)}


def _pairs():
    for group in GROUPS:
        plans = importlib.import_module(f"clickledger.plans.{group}")
        sql = importlib.import_module(f"clickledger.plans.{group}_sql")
        for attr in sorted(dir(sql)):
            if attr.endswith("_SQL") and isinstance(getattr(sql, attr), str):
                name = attr[:-4].lower()
                yield pytest.param(getattr(plans, name), getattr(sql, attr), name, id=name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_sample_matches_sql(spark, sample_dir, job, sql, name):
    con = oracle.duck(sample_dir)
    problem = oracle.diff(job(spark, sample_dir), con, sql, numeric_text=True, drop=WRITE_TIME.get(name, ()))
    assert not problem, problem


@pytest.mark.parametrize("job,sql,name", PAIRS)
def test_odd_rows_match_sql(spark, odd_dir, job, sql, name):
    con = oracle.duck(odd_dir)
    problem = oracle.diff(job(spark, odd_dir), con, sql, numeric_text=True, drop=WRITE_TIME.get(name, ()))
    assert not problem, problem
