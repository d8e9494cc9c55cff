"""Physical-plan properties the jobs rely on at scale."""

from feedcraft.plans import demand, trips as TR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_weather_and_keeps_trips_unshuffled(spark, sf_small):
    enriched = TR.enriched_trips(spark, sf_small)
    text = plan(enriched)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_report_reads_only_needed_trip_columns(spark, sf_small):
    text = plan(demand.trips_per_week_query(spark, sf_small))
    scan = [line for line in text.splitlines() if "trip_records" in line and "FileScan" in line]
    assert scan and "pickup_longitude" not in scan[0] and "payment_type" not in scan[0]


def test_hourly_demand_shuffles_only_partial_aggregates(spark, sf_small):
    text = plan(demand.hourly_demand_query(spark, sf_small))
    assert "HashAggregate" in text and "Window" not in text
