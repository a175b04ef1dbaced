"""Dealing documents into shards of equal bytes, tokens and rows.

Documents with equal texts form a group and stay together. Groups are packed as
vectors of (bytes, tokens, rows): the largest first, each into the shard whose
residual capacity has the highest dot product with it. What is packed is a
bounded number of bundles, whatever the number of groups: small groups are
hashed into ``BUNDLES`` bundles, and a group above a bundle's fair share, of
which there can be only a few thousand, is a bundle of its own. Only a group larger
than a shard's fair share is split over several bundles, as no shard can take it whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.storage import stored

BUNDLES = 8192
#: Rows numbered by one task at most, on average.
CELL_ROWS = 100_000
#: Bytes a row takes besides its text.
ROW_BYTES = 16


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``sizes`` (bundles x resources), by vector bin packing."""
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for k in np.lexsort((np.arange(len(sizes)), -scaled[:, 0])):
        placed[k] = int((left @ scaled[k]).argmax())
        left[placed[k]] -= scaled[k]
    return placed


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, tokens, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus 16; a null text has no bytes and
    groups with empty ones. Shards count from 0, ``slot`` from 0 without gaps in
    each shard. The same rows give the same result however they are partitioned.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).first()
    if not total.rows:
        return rows.select("doc_id", "size", "tokens", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("s"), F.sum("tokens").alias("t"), F.count(F.lit(1)).alias("n"))
    share = F.greatest(F.col("s") / total.size, F.col("t") / total.tokens, F.col("n") / total.rows)
    large = groups.where(share > 1 / BUNDLES).select("text_hash", F.when(share > 1 / shards, F.ceil(share * shards * 64)).otherwise(1).cast("int").alias("parts"))
    # At most 3 x BUNDLES groups can be above 1 / BUNDLES of one of three totals.
    bundle = F.when(F.col("parts").isNull(), F.struct(F.pmod("text_hash", F.lit(BUNDLES)).alias("b"), F.lit(-1).alias("part"))).otherwise(
        F.struct(F.col("text_hash").alias("b"), F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    )
    bundled = rows.join(F.broadcast(large), "text_hash", "left").withColumn("bundle", bundle).drop("parts")
    bundled = bundled.withColumn("cell", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 + total.rows // BUNDLES // CELL_ROWS)))
    sums = bundled.groupBy("bundle").agg(F.sum("size").alias("s"), F.sum("tokens").alias("t"), F.count(F.lit(1)).alias("n")).orderBy("bundle").collect()
    placed = pack(np.array([[r.s, r.t, r.n] for r in sums], float), shards)
    spark = docs.sparkSession
    shape = "bundle struct<b:long,part:int>, shard int"
    table = spark.createDataFrame([(r.bundle, int(k)) for r, k in zip(sums, placed, strict=True)], shape)

    # Slots: rows are numbered within small cells, whose offsets add up per shard.
    cells = bundled.groupBy("bundle", "cell").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(table), "bundle")
    before = Window.partitionBy("shard").orderBy("bundle", "cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("bundle", "cell", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("bundle", "cell").orderBy("doc_id", "text_hash"))
    return bundled.withColumn("within", within).join(cells, ["bundle", "cell"]).select(
        "doc_id", "size", "tokens", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot")
    )
