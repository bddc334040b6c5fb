"""Each job with reference SQL beside it returns exactly the SQL's rows (DuckDB over the same files)."""

from pathlib import Path

import pytest

from parcelworks.plans import jobs
from tests.compare import same_rows

SQL_DIR = Path(jobs.__file__).parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    result = getattr(jobs, name)(spark, tables_dir)
    ok, why = same_rows(result, tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert ok, why
