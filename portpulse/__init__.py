"""portpulse: port-counter traffic analytics on Spark.

Switches report cumulative byte counters per port. portpulse turns those
counters into per-interval traffic series, derives lag features, trains and
compares regression models on them, and scores new samples as they stream in,
labelling each port Normal, High or Congested.

Everything is expressed as DataFrame transformations, MLlib-style estimators
and Structured Streaming queries, so one code path serves a single log file
and a fleet-wide table.
"""

__version__ = "0.1.0"
