"""Each query with reference SQL must return exactly the SQL's rows."""

from __future__ import annotations

import pytest

from claimforge.operators.catalog import CatalogError
from claimforge.plans import jobs, reference_sql

from .compare import duckdb_rows, normalised

# Jobs that lint the catalog first and refuse to run on a catalog with issues.
LINT_GATED = {"consolidate_payloads", "collect_company_payloads"}


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = str(data_root / folder_name)
    if name in LINT_GATED and not jobs.lint_catalog(spark, folder).isEmpty():
        with pytest.raises(CatalogError):
            getattr(jobs, name)(spark, folder).collect()
        return
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_rows(folder, reference_sql.QUERIES[name])
    assert normalised(got) == normalised(want)
