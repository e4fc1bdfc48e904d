"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from compare import diff, duck

from tablesync import jobs
from tablesync.oracle import oracle_queries

ORACLES = oracle_queries()


def folders():
    root = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        found.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder):
    result = jobs.job(name)(spark, folder)
    problem = diff(result, duck(folder), ORACLES[name])
    assert problem is None, problem
