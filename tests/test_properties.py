"""Properties of every analysis: empty tables work, results do not change when the tables are
split into more files, and plans stay inside the JVM without Cartesian products."""

import contextlib
import io
import os

import pytest

from quarry import testing

from test_plans_sql import CASES


@pytest.fixture(scope="module")
def reshaped_tables(spark, data_dir, tmp_path_factory):
    """Two copies of the odd tables: one with no rows (same schemas), one split into 5 files."""
    src = os.path.join(data_dir, "odd")
    empty = str(tmp_path_factory.mktemp("empty"))
    split = str(tmp_path_factory.mktemp("split"))
    for f in sorted(os.listdir(src)):
        if not f.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(src, f))
        df.limit(0).write.parquet(os.path.join(empty, f))
        df.repartition(5).write.parquet(os.path.join(split, f))
    return {"empty": empty, "split": split}


@pytest.mark.parametrize("shape", ["empty", "split"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_reshaped_tables_match_reference_sql(spark, reshaped_tables, shape, query, sql):
    root = reshaped_tables[shape]
    got = testing.spark_rows(query(spark, root))
    con = testing.duckdb_views(root)
    assert testing.diff(got, testing.sql_rows(con, sql)) == ""


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_plans_have_no_python_or_cartesian_steps(spark, data_dir, query, sql):
    text = plan_text(query(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
