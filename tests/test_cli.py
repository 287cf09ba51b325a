"""The command line runs a job and writes its result."""

import pytest

from sitepulse.__main__ import _parse_params, jobs, kafka_arguments, main, make_parser
from sitepulse.sources.streams import kafka_options
from sitepulse.streaming.text_streams import read_running_totals


def test_job_listing_covers_the_plans():
    names = jobs()
    assert {"daily_site_report", "top_articles", "site_metrics_stream", "cell_state"} <= set(names)
    assert "run_site_metrics" not in names


def test_params_are_typed():
    assert _parse_params(["n=3", "rsd=0.02", "store=total"]) == {"n": 3, "rsd": 0.02, "store": "total"}


def test_run_writes_parquet(spark, sf001, scratch):
    assert main(["run", "top_articles", sf001, "--param", "n=3", "--out", f"{scratch}/top"]) == 0
    rows = spark.read.parquet(f"{scratch}/top").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_loads_never_replace_existing_data(spark, sf001, scratch):
    from pyspark.errors import AnalysisException

    from sitepulse.plans import profiles

    profiles.profile_bulk_load(spark, sf001, target=f"{scratch}/profiles")
    with pytest.raises(AnalysisException):
        profiles.profile_bulk_load(spark, sf001, target=f"{scratch}/profiles")


def test_kafka_arguments_reach_the_source():
    given = ["--kafka", "b:9092", "--topics", "x,y", "--group", "g", "--max-records", "500", "--out", "/o"]
    for command in ("site-stream", "text-stream"):
        options = kafka_options(**kafka_arguments(make_parser().parse_args([command, *given])))
        assert options == {"kafka.bootstrap.servers": "b:9092", "subscribe": "x,y", "startingOffsets": "earliest",
                           "groupIdPrefix": "g", "maxOffsetsPerTrigger": "500"}


@pytest.mark.parametrize("given", [
    ["text-stream", "--out", "/o"], ["text-stream", "--kafka", "b:9092", "--out", "/o"],
    ["text-stream", "--folder", "/i", "--socket", "h:1", "--out", "/o"], ["site-stream", "--topics", "x", "--out", "/o"]])
def test_streams_need_one_whole_source(given):
    with pytest.raises(SystemExit):
        main(given)


def test_text_stream_goes_on_where_it_stopped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, line in (("a.txt", "one two one"), ("b.txt", "two three")):
        (tmp_path / "in" / name).write_text(line)
        assert main(["text-stream", "--folder", f"{tmp_path}/in", "--once", "--out", f"{tmp_path}/out"]) == 0
    totals = read_running_totals(spark, f"{tmp_path}/out/counts").collect()
    assert sorted(totals) == [("one", 2), ("three", 1), ("two", 2)]
