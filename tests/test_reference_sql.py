"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from gridmart import jobs
from gridmart.plans.reference_sql import available, reference_sql

from .compare import assert_same_rows, duck

QUERIES = available()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_query_matches_reference_sql(spark, tiny_root, odd_root, name, which):
    root = tiny_root if which == "tiny" else odd_root
    job = getattr(jobs, name)
    assert_same_rows(job(spark, root), duck(root), reference_sql(name))
