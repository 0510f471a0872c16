"""Physical plans: pushdown, pruning, broadcast region lookup, group limits, no Python."""

from __future__ import annotations

from tallyrank.plans import photos, sales, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    plan = _plan(photos.top_tags_by_country(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(longitude), IsNotNull(latitude), Not(EqualTo(longitude,)), Not(EqualTo(latitude,))]" in plan
    assert "ReadSchema: struct<user_tags:string,machine_tags:string,longitude:string,latitude:string>" in plan


def test_counts_aggregate_partially(spark, data_root):
    plan = _plan(text.word_count(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_client_reads_one_column(spark, data_root):
    plan = _plan(sales.top_client(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<record:string>" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "limit" in plan.lower()


def test_line_numbering_does_not_shuffle_lines(spark, scratch):
    import os

    from tallyrank.sources.lines import number_lines

    os.makedirs(f"{scratch}/t")
    with open(f"{scratch}/t/a.txt", "w", encoding="utf-8") as handle:
        handle.write("\n".join(f"line {i}" for i in range(500)))
    plan = _plan(number_lines(spark, f"{scratch}/t"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(file_path" not in plan
