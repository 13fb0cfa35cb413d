"""Every job that has a SQL statement returns exactly the statement's rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tablemove.plans as plans
from sqlcheck import assert_same_rows


def _job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tablemove.plans.{info.name}")
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", plans.jobs_with_sql())
def test_job_matches_sql(spark, small, name):
    assert_same_rows(_job(name)(spark, small), small, plans.expected_sql(name))
