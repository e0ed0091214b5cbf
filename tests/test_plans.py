"""Physical plans: pushed filters, pruned scans, one shuffle, no Python."""

import pytest

from sitelens.plans import over_tables as q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges(df):
    return plan_text(df).count("Exchange hashpartitioning")


@pytest.fixture()
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_site_counts_plan(spark, base):
    df = q.site_counts(spark, base)
    text = plan_text(df)
    assert count_exchanges(df) == 1
    assert "PushedFilters: [IsNotNull(site_2g), IsNotNull(site_3g), IsNotNull(site_4g)]" in text
    assert "ReadSchema: struct<nom_op:string,nom_reg:string,site_2g:string,site_3g:string,site_4g:string>" in text
    assert "partial_sum" in text


def test_site_coordinates_plan(spark, base):
    df = q.site_coordinates(spark, base)
    text = plan_text(df)
    # one shuffle by (region, chunk) to sort chunks apart, one by region to join them
    assert count_exchanges(df) == 2
    assert "partial_collect_list" in text
    assert "ReadSchema: struct<nom_op:string,nom_reg:string,x_lambert_93:string,y_lambert_93:string>" in text


QUERIES = sorted(
    name
    for name, fn in vars(q).items()
    if callable(fn) and getattr(fn, "__module__", None) == q.__name__ and not name.startswith("_")
    and name not in {"load", "strictly_parsed_records"}
)


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, base, name):
    df = getattr(q, name)(spark, base)
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, f"{name} evaluates Python: {node}"


def test_keyed_merge_single_shuffle(spark, base):
    from sitelens.operators.keyed import latest_value_per_key

    df = latest_value_per_key(q.load(spark, base, "sitecount_writes"), "key", ["operateur", "region"], ["batch_id", "write_id"])
    assert count_exchanges(df) == 1
    assert "partial_max" in plan_text(df)
