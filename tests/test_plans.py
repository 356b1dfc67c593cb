"""Physical plan shapes the jobs rely on to scale."""

from __future__ import annotations

import re

from eventflow.plans import ads, logins, scores, traffic, visitors


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="extended")
    return capsys.readouterr().out


def test_top_pages_limits_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_of(traffic.top_pages(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan


def test_capped_clicks_limit_groups_before_the_shuffle(spark, small_dir, capsys):
    plan = plan_of(ads.ad_click_fraud(spark, small_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Expand" not in plan


def test_enrichment_broadcasts_the_small_lookup(spark, small_dir, capsys):
    plan = plan_of(scores.etl_enrich_json(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan
    plan = plan_of(scores.enrich_area_as_of(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_visitor_counts_aggregate_in_two_levels(spark, small_dir, capsys):
    plan = plan_of(visitors.unique_visitors_hourly(spark, small_dir), capsys)
    assert plan.count("HashAggregate") >= 4


def test_login_pairs_partition_by_user_and_time_bucket(spark, small_dir, capsys):
    plan = plan_of(logins.consecutive_login_failures(spark, small_dir), capsys)
    assert re.search(r"hashpartitioning\(user_id#\d+L?, _bucket#\d+L?", plan)
