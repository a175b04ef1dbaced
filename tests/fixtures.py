"""Small hand-made counter logs with known answers.

All rows here are made up for the tests: a handful of switches and ports
whose counters are chosen to hit each cleaning rule once.
"""

from pyspark.sql import DataFrame, SparkSession

from portpulse.sources.tables import COUNTER_LOG

# Header-less CSV text of a counter log; seq is the row's position.
EDGE_LOG = """\
10:00:00,1,1,1000,100
10:00:00,1,4294967294,5,5
10:00:00,2,1,0,0
10:00:05,1,1,2000,300
10:00:05,2,1,0,0
10:00:10,1,1,501999,600
10:00:10,2,1,oops,10
10:00:15,1,1,1001999,1000
10:00:15,2,1,49999999,50
10:00:20,1,1,40,10
10:00:20,2,1,99999999,90
10:00:25,1,1,740,30
10:00:25,2,1,100000099,5
10:00:30,2,1,100000099,5
10:00:30,2,1,100000199,12
10:00:30,3,1,7,7
10:00:35,1,1,,60"""

# (seq, datapath, port, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1, status)
EDGE_FEATURES = [
    (5, 1, 1, 499999, 300, 1000, 200, "Normal"),
    (7, 1, 1, 500000, 400, 499999, 300, "High"),
    (8, 2, 1, 49999999, 50, 0, 0, "High"),
    (10, 2, 1, 50000000, 40, 49999999, 50, "Congested"),
    (11, 1, 1, 700, 20, 500000, 400, "Normal"),
    (13, 2, 1, 0, 0, 50000000, 40, "Normal"),
    (14, 2, 1, 100, 7, 0, 0, "Normal"),
]

MIDNIGHT_LOG = """\
23:59:45,1,1,100,10
23:59:50,1,1,300,30
23:59:55,1,1,600,60
00:00:00,1,1,1000,100
00:00:05,1,1,1500,150
00:00:10,1,1,2100,210"""


def log_frame(spark: SparkSession, text: str, first_seq: int = 0) -> DataFrame:
    rows = []
    for i, line in enumerate(text.splitlines()):
        fields = [f if f != "" else None for f in line.split(",")]
        rows.append((first_seq + i, *fields))
    return spark.createDataFrame(rows, COUNTER_LOG)
