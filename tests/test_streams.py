"""Streaming jobs equal their batch counterparts, across file boundaries and
restarts from the checkpoint."""

import uuid

from pyspark.sql import functions as F

from portpulse.operators import cleaning, rates
from portpulse.sources.tables import PORT_STATS
from portpulse.streaming import jobs
from portpulse.streaming.sources import counter_stream, switch_event_stream
from tests.fixtures import EDGE_LOG, log_frame


def _land(df, landing):
    # Each delivery is a new folder of files under the landing folder's parent,
    # then its files are moved in one by one.
    spark = df.sparkSession
    staging = f"{landing}-staging-{uuid.uuid4().hex[:6]}"
    df.coalesce(1).write.parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for st in fs.listStatus(src):
        if st.getPath().getName().endswith(".parquet"):
            fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{uuid.uuid4().hex}.parquet"))


def _drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_stream_cursor_withholds_old_rows(spark, scratch):
    raw = log_frame(spark, EDGE_LOG)
    _land(raw, f"{scratch}/landing")
    _drain(jobs.feature_sink(counter_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt", "available-now", cursor=7))
    got = sorted(r["seq"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [7, 8, 10, 11, 13, 14]


def test_network_status_however_the_streams_interleave(spark, scratch):
    import datetime as dt

    # Made-up events: switch 1 reconnects, switch 2 ends disconnected, switch 3 has no traffic rows.
    states = [(1, "MAIN"), (2, "MAIN"), (3, "MAIN"), (1, "DEAD"), (2, "DEAD"), (1, "MAIN")]
    events = spark.createDataFrame(
        [(i, dt.datetime(2027, 1, 1, 0, i), dp, st) for i, (dp, st) in enumerate(states)],
        "seq long, ts timestamp_ntz, datapath long, state string",
    )
    raw = log_frame(spark, EDGE_LOG)
    early, late = (raw.where("seq < 9"), "log"), (raw.where("seq >= 9"), "log")
    first, last = (events.where("seq < 4"), "events"), (events.where("seq >= 4"), "events")
    for n, deliveries in enumerate([[[early, first], [late, last]], [[last, late], [first, early]]]):
        root = f"{scratch}/{n}"
        first_log, first_events = log_frame(spark, ""), events.limit(0)
        _land(first_log, f"{root}/log")
        _land(first_events, f"{root}/events")
        for phase in deliveries:
            for rows, name in phase:
                _land(rows, f"{root}/{name}")
            _drain(jobs.network_status(
                counter_stream(spark, f"{root}/log", 1), switch_event_stream(spark, f"{root}/events", 1),
                f"{root}/out", f"{root}/ckpt", "available-now",
            ))
        got = [tuple(r) for r in jobs.read_network_status(spark, f"{root}/out").collect()]
        assert got == [(1, 1, 11, 700, 20, "Normal", dt.datetime(2027, 1, 1, 0, 5))]


def test_reply_ingest_stream_each_reply_once(spark, scratch):
    import datetime as dt

    from portpulse.sources.replies import ingest_replies
    from portpulse.sources.tables import PORT_REPLIES
    from portpulse.streaming.sources import reply_stream

    # Made-up replies: two switches, one reply without a time, one empty body.
    def rec(p, rx, tx):
        return {"port_no": p, "rx_bytes": rx, "tx_bytes": tx}

    rows = [
        (0, dt.datetime(2027, 3, 1, 10, 0, 0), 7, [rec(1, 10, 1), rec(4294967294, 5, 5), rec(2, 20, 2)]),
        (1, None, 7, [rec(1, 11, 1)]),
        (2, dt.datetime(2027, 3, 1, 10, 0, 5), 8, []),
        (3, dt.datetime(2027, 3, 1, 10, 0, 5), 7, [rec(1, 30, None), rec(None, 1, 1)]),
    ]
    replies = spark.createDataFrame(rows, PORT_REPLIES)
    landing = f"{scratch}/landing"
    _land(replies.where("reply_seq < 2"), landing)
    _drain(jobs.ingest_replies(reply_stream(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", "available-now"))
    _land(replies.where("reply_seq >= 2"), landing)
    _drain(jobs.ingest_replies(reply_stream(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", "available-now"))
    got = spark.read.parquet(f"{scratch}/out/port_stats").drop("batch")
    want, _ = ingest_replies(replies)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(r["seq"] for r in got.collect()) == [0, 2, 3 * 65536, 3 * 65536 + 1]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_counter_ingest_stream_quarantines_and_adds_each_row_once(spark, scratch):
    raw = log_frame(spark, EDGE_LOG)
    landing = f"{scratch}/landing"
    _land(raw.where("seq < 9"), landing)
    _drain(jobs.ingest_counters(counter_stream(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", "available-now"))
    _land(raw.where("seq >= 9"), landing)
    _drain(jobs.ingest_counters(counter_stream(spark, landing), f"{scratch}/out", f"{scratch}/ckpt", "available-now"))
    got = spark.read.parquet(f"{scratch}/out/port_stats").drop("batch")
    assert sorted(r["seq"] for r in got.collect()) == [0, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 15]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").drop("batch")
    assert sorted((r["seq"], r["reason"]) for r in bad.collect()) == [(6, "rx_bytes"), (16, "rx_bytes")]


def test_table_ingest_rerun_adds_nothing(spark, sf001, scratch):
    from portpulse.plans.counters import counter_log_ingest

    first = counter_log_ingest(spark, sf001, out_dir=scratch).count()
    again = counter_log_ingest(spark, sf001, out_dir=scratch)
    assert again.count() == first
    assert again.select("seq").distinct().count() == first


def test_history_is_read_only_for_late_samples(spark):
    samples = cleaning.clean_samples(log_frame(spark, EDGE_LOG))
    first, rest = samples.where("seq < 8"), samples.where("seq >= 8")

    def unread():
        raise AssertionError("history was read")

    _, tails = jobs._continued_by_clock(first, None, unread)
    got, tails = jobs._continued_by_clock(rest, tails, unread)
    want = rates.rate_features(samples, "clock").where("seq >= 8")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    late = cleaning.clean_samples(log_frame(spark, "10:00:12,1,1,700000,800", first_seq=17))
    got, _ = jobs._continued_by_clock(late, tails, lambda: samples.unionByName(late))
    assert [(r["seq"], r["rx_rate"]) for r in got.collect()] == [(17, 198001)]


def test_late_replay_matches_recomputing_each_batch(spark, scratch):
    raw = log_frame(spark, EDGE_LOG)
    late = log_frame(spark, "10:00:12,1,1,700000,800", first_seq=17)
    table = raw.unionByName(late)
    landing = f"{scratch}/landing"
    batches = [(0, 7), (7, 11), (11, 17), (17, 18)]
    for lo, hi in batches:
        _land(table.where((F.col("seq") >= lo) & (F.col("seq") < hi)), landing)
    _drain(jobs.late_replay(counter_stream(spark, landing, 1), f"{scratch}/history", f"{scratch}/out", f"{scratch}/ckpt", "available-now"))
    got = spark.read.parquet(f"{scratch}/out").drop("batch")
    # Brute force: clock-order features over everything delivered so far,
    # keeping the rows of the batch just delivered.
    want = []
    for lo, hi in batches:
        seen = cleaning.clean_samples(table.where(F.col("seq") < hi))
        feats = rates.rate_features(seen, "clock").where((F.col("seq") >= lo) & (F.col("seq") < hi))
        want += [tuple(r) for r in feats.select(*rates.FEATURE_COLUMNS).collect()]
    assert sorted(map(tuple, got.select(*rates.FEATURE_COLUMNS).collect())) == sorted(want)
    row17 = got.where("seq = 17").first()
    assert (row17["rx_rate"], row17["tx_rate"], row17["rx_rate_lag1"], row17["tx_rate_lag1"]) == (198001, 200, 499999, 300)
    # Rebuilding a series reads samples that are typed already.
    assert spark.read.parquet(f"{scratch}/history").drop("batch").schema == PORT_STATS
