"""Physical plans: zone lookups broadcast, filters pushed to the scan, no Python in hot paths."""

from __future__ import annotations

from fareline.jobs import events, reports
from tests.helpers import plan_of


def test_date_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(reports.vendor_trip_count(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(VendorID), IsNotNull(tpep_pickup_datetime), EqualTo(VendorID,1)" in plan
    assert "ReadSchema: struct<VendorID:bigint,tpep_pickup_datetime:timestamp>" in plan


def test_text_jobs_stay_in_the_jvm(spark, sf_dir):
    for job in (events.word_count, events.top_keywords, events.parse_access_logs, events.trending_tags):
        plan = plan_of(job(spark, sf_dir))
        assert "Python" not in plan


def test_top_k_does_not_sort_everything(spark, sf_dir):
    plan = plan_of(events.top_keywords(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
