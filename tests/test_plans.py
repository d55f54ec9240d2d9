"""Physical plans: no nested-loop or cartesian joins, no Python in the hot path."""

import pytest

from logweave.plans import attribution, regions, stations, weblog
from tests.helpers import plan_text

JOBS = [attribution.visit_attribution_first, attribution.visit_attribution_latest,
        attribution.user_interest_tags, regions.ip_regions, regions.ip_region_lookup_left,
        regions.ip_range_overlaps, stations.station_stays, weblog.visit_sessions,
        stations.top_dwell_locations, weblog.top_hosts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_join_or_python(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_text(regions.ip_regions(spark, tables_dir))
    assert "ReadSchema: struct<seq:bigint,line:string>" in plan
    from logweave.plans import layouts
    from logweave.sources.tables import filter_day_range, load_table

    days = filter_day_range(load_table(spark, tables_dir, "action_log"), "2025-03-03", "2025-03-05")
    p2 = plan_text(layouts.action_visits(days))
    assert "GreaterThanOrEqual(log_day,2025-03-03)" in p2 and "LessThanOrEqual(log_day,2025-03-05)" in p2


def test_each_line_is_split_once(spark, tables_dir):
    from logweave.plans import layouts
    from logweave.sources.tables import load_table

    plan = plan_text(layouts.action_visits(load_table(spark, tables_dir, "action_log")))
    assert plan.count("split(") == 1


def test_top_k_does_not_sort_everything(spark, tables_dir):
    plan = plan_text(weblog.top_hosts(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan


def test_logins_are_dealt_out_before_they_are_carried_forward(spark, tables_dir):
    plan = plan_text(attribution.visit_attribution_latest(spark, tables_dir))
    carried = plan[plan.index("Generate explode(sequence("):].splitlines()
    below = next(line for line in carried[1:] if "Project" not in line and "Filter" not in line)
    assert "Exchange hashpartitioning" in below and "REPARTITION_BY_NUM" in below
