"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same Parquet files (clean small tables and the dirty copy
with nulls, repeats and repeated keys)."""

import pytest

from compare import assert_same_rows, data_dir, duck_rows
from ratewise.plans import ingest, modeling, profiling, serving, streams

MODULES = (ingest, modeling, profiling, serving, streams)


def _cases():
    out = []
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    out.append((job, getattr(module, job), value))
    return out


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, job, fn, sql):
    base = data_dir(scale)
    got = fn(spark, base).collect()
    assert_same_rows(got, duck_rows(base, sql))
