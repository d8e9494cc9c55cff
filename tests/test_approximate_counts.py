"""Approximate distinct counts stay within 5% of the exact ones on every day."""

import os

import pytest
from pyspark.sql import functions as F

from feedcraft.operators import sessions as S
from feedcraft.plans import access_log, clickstream
from feedcraft.sources.readers import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_daily_counts_are_close(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    hosts = access_log.access_log_table(spark, folder).where("ip <> ''")
    day = F.try_to_date(F.substring("date", 1, 11), access_log.LOG_DATE_PATTERN).alias("day")
    clicks = clickstream.load_clicks(spark, folder).where(S.is_valid_click())
    cases = [
        (access_log.approx_daily_log_hosts(spark, folder), hosts.groupBy(day).agg(F.countDistinct("ip"))),
        (clickstream.approx_daily_active_users(spark, folder),
         clicks.groupBy(F.to_date("click_ts").alias("day")).agg(F.countDistinct("user_id"))),
    ]
    for approximate, exact in cases:
        got, want = dict(map(tuple, approximate.collect())), dict(map(tuple, exact.collect()))
        assert got.keys() == want.keys()
        assert all(abs(got[d] - n) <= 0.05 * n for d, n in want.items())
