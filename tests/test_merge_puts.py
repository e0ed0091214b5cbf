"""Merging plain puts: what each task sorts before the merge."""

import re

from sitelens.operators.keyed import cell_values, merge_puts


def puts(spark):
    # made-up puts: the later one of key "a" writes only v
    return spark.createDataFrame(
        [("a", 1, "t", "old", "kept"), ("a", 2, "t", "new", None), ("b", 1, "t", None, "only")],
        "key string, at int, source string, v string, w string",
    )


def test_each_cell_is_the_newest_written(spark):
    merged = merge_puts(puts(spark), "key", ["v", "w"], ["at", "source"])
    rows = {tuple(r) for r in cell_values(merged, "key", ["v", "w"]).collect()}
    assert rows == {("a", "new", "kept"), ("b", None, "only")}


def test_tasks_sort_plain_puts_not_stamped_cells(spark):
    merged = merge_puts(puts(spark), "key", ["v", "w"], ["at", "source"])
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    partial = plan[plan.rindex("partial_max"):]
    below = partial.split("\n", 1)[1]
    assert "partial_max(CASE WHEN" in plan
    assert not re.search(r"named_struct|struct\(", below)


def test_puts_with_a_numbered_key_are_sorted_by_the_number(spark):
    numbered = puts(spark).selectExpr("*", "ascii(key) AS n")
    merged = merge_puts(numbered, "key", ["v", "w"], ["at", "source"], number="n")
    assert merged.columns == ["key", "v", "w"]
    rows = {tuple(r) for r in cell_values(merged, "key", ["v", "w"]).collect()}
    assert rows == {("a", "new", "kept"), ("b", None, "only")}
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"n"}
