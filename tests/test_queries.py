"""Every job that has DuckDB SQL agrees with DuckDB over the odd tables and the smallest scale.

The odd tables hold nulls, repeated rows and repeated keys; the SQL
states each result directly from the definitions.
"""

import os

import pytest

from byline.plans import articles, batch, editors, models, months, quality
from tests.duckdb_compare import assert_same

MODULES = (articles, batch, editors, models, months, quality)
CASES = sorted(
    (mod.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for mod in MODULES
    for name, value in vars(mod).items()
    if name.endswith("_SQL") and isinstance(value, str)
)


def _job(module_name, query):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module_name]
    return getattr(mod, query), getattr(mod, query.upper() + "_SQL")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module_name, query", CASES)
def test_job_matches_duckdb_sql(spark, data_root, folder, module_name, query):
    data_dir = os.path.join(data_root, folder)
    job, sql = _job(module_name, query)
    assert_same(job(spark, data_dir), data_dir, sql)
