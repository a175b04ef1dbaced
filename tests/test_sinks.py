"""Written tables: the CSV log, keyed merges and per-run result files."""

import pytest
from pyspark.sql import functions as F

from portpulse.operators import cleaning, rates
from portpulse.plans.sources import features_of_lines
from portpulse.sinks.csv_log import append_counter_csv, read_counter_csv_typed
from portpulse.sinks.features import ArrivalFeatureTable, FeatureTable
from portpulse.sources.csv_log import read_counter_csv, read_log_lines
from tests.fixtures import EDGE_LOG, log_frame


def test_csv_log_appends_one_header_per_file(spark, scratch):
    samples = cleaning.clean_samples(log_frame(spark, EDGE_LOG))
    append_counter_csv(samples.where("seq < 8"), scratch, 0)
    append_counter_csv(samples.where("seq >= 8"), scratch, 1)
    append_counter_csv(samples.where("seq >= 8"), scratch, 1)  # a restart repeats batch 1
    back = read_counter_csv_typed(spark, scratch)
    assert back.count() == samples.count()
    text = spark.read.option("recursiveFileLookup", True).text(scratch).withColumn("file", F.input_file_name())
    per_file = text.groupBy("file").agg(
        F.count(F.when(F.col("value") == "timestamp,datapath,port,rx_bytes,tx_bytes", 1)).alias("headers")
    )
    assert per_file.where("headers != 1").count() == 0
    raw = read_counter_csv(spark, f"{scratch}/part-000000000")
    stamps = {r["timestamp"] for r in raw.collect()}
    assert "10:00:00" in stamps and "timestamp" not in stamps


def _rows(df):
    return sorted(map(tuple, df.select(*rates.FEATURE_COLUMNS).collect()))


def test_overlapping_refreshes_keep_one_row_per_sample(spark, scratch):
    features = rates.rate_features(cleaning.clean_samples(log_frame(spark, EDGE_LOG)))
    table = FeatureTable(spark, scratch)
    old = features.withColumn("rx_rate", F.lit(-1).cast("long"))
    table.replace_from(0, old)
    table.replace_from(10, features)
    table.replace_from(8, features)
    table.replace_from(8, features)
    assert _rows(table.read()) == _rows(old.where("seq < 8").unionByName(features.where("seq >= 8")))


@pytest.mark.parametrize("cuts", [[17], [5, 9, 17], list(range(1, 18))[::2] + [17, 17]])
def test_arrival_refreshes_equal_the_whole_log(spark, scratch, cuts):
    raw = log_frame(spark, EDGE_LOG)
    table = ArrivalFeatureTable(spark, scratch)
    for cut in cuts:
        table.refresh(raw.where(F.col("seq") < cut))
    table.refresh(raw)
    assert _rows(table.read()) == _rows(rates.rate_features(cleaning.clean_samples(raw), "arrival"))


def test_written_log_files_lead_to_features(spark, scratch):
    samples = cleaning.clean_samples(log_frame(spark, EDGE_LOG))
    append_counter_csv(samples.where("seq < 8"), f"{scratch}/log", 0)
    append_counter_csv(samples.where("seq >= 8"), f"{scratch}/log", 1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # several splits per file
    try:
        lines = read_log_lines(spark, f"{scratch}/log")
        per_file = lines.groupBy("file").agg(F.min("line_no"), F.max("line_no") - F.count("*"), F.count_distinct("line_no") - F.count("*"))
        assert {tuple(r)[1:] for r in per_file.collect()} == {(1, 0, 0)}
        assert lines.where("line_no = 1").select("line").distinct().count() == 1
        got = features_of_lines(spark, lines, f"{scratch}/out").drop("file", "line_no", "seq")
        want = rates.rate_features(samples).drop("seq")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
