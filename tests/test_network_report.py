from ridetally.cli import main
from ridetally.plans.network import network_report
from tests.support import feed, hour, values, write_inputs


def test_aggregates_across_stations_and_breaks_ties_by_earliest_label(
    spark, tmp_path, out_dir
):
    rentals = feed(
        hour("2011-01-01", 8, 1, cnt=10),
        hour("2011-01-01", 12, 2, cnt=20),
        hour("2011-01-03", 12, 1, cnt=30),
        hour("2011-01-04", 12, 1, cnt=None),
        hour(None, 8, 2, cnt=40),
    )
    findings = values(
        network_report(spark, write_inputs(tmp_path, rentals=rentals), out_dir)
    )

    assert findings == [
        ("busiest_day", "2011-01-01", 30),
        ("busiest_week", "2011-W01", 30),
        ("daily_mean", "weekday", 15),
        ("daily_mean", "weekend", 30),
        ("day_name_mean", "Monday", 30),
        ("day_name_mean", "Saturday", 15),
        ("day_name_mean", "Tuesday", None),
        ("day_name_mean", "Wednesday", 40),
        ("quietest_day", "2011-01-04", 0),
        ("share_pct", "Spring", 60),
        ("share_pct", "Summer", 40),
        ("share_pct", "casual", 10),
        ("share_pct", "peak", 50),
        ("share_pct", "registered", 40),
        ("top_hours", "12", 50),
        ("top_hours", "8", 50),
        ("weather", "Clear/Partly Cloudy", 5),
    ]
    assert main(["network-report", out_dir]) == 0
    assert values(spark.read.parquet(f"{out_dir}/network_report/findings")) == findings


def test_empty_feed_returns_only_null_metrics(spark, empty_dir):
    labels = ["casual", "peak", "registered", "weekday", "weekend"]
    assert values(network_report(spark, empty_dir), "label", "value") == [
        (label, None) for label in labels
    ]
