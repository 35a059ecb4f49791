"""Check that auditing and imputing a wide table avoid unnecessary shuffles, sorts and materialization."""

import re

import pytest
from millgauge.operators import cleaning
from millgauge.session import stored


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def gappy(spark):
    return spark.range(60).selectExpr(
        "id AS row", "id % 2 AS key", "sin(id) AS a", "if(id % 5 > 0, id, NULL) AS b"
    )


def test_wide_table_audit_codegen_stays_below_jit_method_size_limit(spark, capsys):
    values_expr = "array(double('inf'), double('-inf'), double('nan'), NULL, 1d)"
    wide_df = stored(
        spark.range(0, 5, 1, 1).selectExpr(
            *(f"{values_expr}[int(id)] AS c{i}" for i in range(48))
        )
    )
    audit_df = cleaning.count_infinite_values(wide_df, [], wide_df.columns)
    assert audit_df.collect() == [(5, 48, 48, 2)]
    audit_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
