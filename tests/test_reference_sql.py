"""Every query with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from courier.plans import archive, language, reference_sql, reference_sql_names, text, timeline, topics

from .conftest import data_root
from .helpers import duck_rows, norm_rows, spark_rows

PLANS = (archive, text, topics, timeline, language)


def plan_function(name: str):
    for module in PLANS:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, folder, name):
    tables_dir = os.path.join(data_root(), folder)
    got = norm_rows(spark_rows(plan_function(name)(spark, tables_dir)))
    want = norm_rows(duck_rows(tables_dir, reference_sql(name)))
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want
