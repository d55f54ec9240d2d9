"""Results do not depend on the number of shuffle partitions."""

import pytest

from logweave.plans import attribution, regions, stations, weblog

JOBS = [attribution.visit_attribution_first, attribution.visit_attribution_latest,
        stations.station_stays, weblog.visit_sessions, regions.ip_regions, weblog.top_urls_per_host,
        attribution.login_gaps]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_partition_count(spark, tables_dir, job):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, job(spark, tables_dir).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
