"""Plan shape: flattening stays inside the scan's tasks and in the JVM;
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

from stratus.operators import flatten
from stratus.plans import forecast_jobs, store_jobs
from stratus.sources.tables import read_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_has_no_exchange_or_python(spark, sf_small):
    parsed = flatten.parse_store(read_store(spark, sf_small))
    plan = _plan(flatten.flatten_forecasts(parsed, first_per_time=True))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_store_reports_skip_content(spark, sf_small):
    plan = _plan(store_jobs.store_inventory_by_day(spark, sf_small))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_chosen_file_filter_reaches_scan(spark, sf_small):
    store = read_store(spark, sf_small)
    plan = _plan(store.where(store.path == "x").select("content"))
    assert "PushedFilters: [IsNotNull(path), EqualTo(path,x)]" in plan


def test_only_doubtful_documents_are_shuffled(spark, data_root):
    """With broadcast joins off, the join with replaced paths moves as many
    documents as were replaced."""
    from stratus.operators import membership, store as st
    store = read_store(spark, f"{data_root}/odd")
    usual = sorted(r.path for r in st.current_files(store).select("path").collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(r.path for r in st.current_files(store).select("path").collect()) == usual
        replaced = st.superseded_paths(store)
        hits = membership._with_hits(store, replaced, "path").where("__hit")
        assert replaced.count() <= hits.count() <= replaced.count() + 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_membership_equals_plain_joins(spark):
    rows = spark.range(3000).selectExpr("nullif(id % 1000, 7) as key", "id")
    keys = spark.range(0, 2000, 3).selectExpr("id as key")
    from stratus.operators import membership
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(membership.rows_within(rows, keys, "key")) == ids(rows.join(keys, "key", "left_semi"))
    assert ids(membership.rows_without(rows, keys, "key")) == ids(rows.join(keys, "key", "left_anti"))
    assert membership.rows_without(rows, keys.limit(0), "key").count() == 3000
