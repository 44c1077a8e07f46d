"""Each query with reference SQL gives the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and keys).
"""

import os

import pytest

from compare import compare
from storeledger.plans import queries as Q
from storeledger.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    problems = compare(getattr(Q, name)(spark, root), root, SQL[name])
    assert not problems, "\n".join(problems[:8])
