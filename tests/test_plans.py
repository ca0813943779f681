"""Physical plans: the load reads history as one column, pushes the day filter down, runs no Python."""

from __future__ import annotations

import re

import pytest

from ledgerline.operators.dedup import join_posts, keyed_batch, new_rows, split_posts, with_dup_hash
from ledgerline.operators.landing import latest_landing
from ledgerline.plans import loads, reports
from ledgerline.schemas import CONTENT_COLUMNS
from ledgerline.sources.tables import daily_batches


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_load_plan_reads_history_hash_only_and_has_no_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    batch = latest_landing(daily_batches(spark, d), "forum", "20240331").select(*CONTENT_COLUMNS)
    wh = loads.default_warehouse(spark, d, "forum")
    plan = plan_text(new_rows(keyed_batch(batch), wh.hashes()))
    assert "ReadSchema: struct<dup_hash:string>" in plan
    assert "EqualTo(feed,forum)" in plan and "EqualTo(batch_key,20240331)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = plan_text(reports.top_commenters(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _nodes(plan):
    out, stack = [], [plan]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def test_bucketed_history_is_not_shuffled(spark, data_root):
    from ledgerline.sources.tables import history
    from ledgerline.sources.warehouse import TableWarehouse

    d = f"{data_root}/sf0.01"
    wh = TableWarehouse(spark, "bucketed_forum_history", buckets=8)
    wh.append(history(spark, d, "forum"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = latest_landing(daily_batches(spark, d), "forum", "20240331").select(*CONTENT_COLUMNS)
        df = new_rows(keyed_batch(batch), wh.hashes(), broadcast_limit=0)
        plan = df._jdf.queryExecution().executedPlan()
        exchanges = [n for n in _nodes(plan) if n.nodeName() == "Exchange"]
        shuffled_tables = [
            s.toString() for e in exchanges for s in _nodes(e) if "bucketed_forum_history" in s.toString() and s.nodeName().startswith("Scan")
        ]
        assert exchanges and not shuffled_tables
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("job", [loads.latest_landing_rows, loads.new_rows_all_days, loads.backfill_rows])
def test_rows_of_many_days_are_shuffled_without_the_text_of_their_post(spark, data_root, job):
    shuffled = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(job(spark, f"{data_root}/sf0.01")))
    assert shuffled
    for columns in shuffled:
        names = {column.split("#")[0].strip() for column in columns.split(",")}
        assert "concatenated" not in names and not {"content", "c_content"} <= names


def test_posts_come_back_to_their_own_rows(spark):
    texts = [("ab", "c", "x"), ("a", "bc", "x"), ("a", "bc", "x"), ("a", "bc", "y"), ("", "abc", "")]
    keyed = with_dup_hash(spark.createDataFrame([(t, "u", "d", c, "n", "d", cc) for t, c, cc in texts], CONTENT_COLUMNS))
    again = join_posts(*split_posts(keyed), keyed.columns)
    assert sorted(again.collect()) == sorted(keyed.collect())
