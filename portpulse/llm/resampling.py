"""Drawing documents so that their words follow those of a target corpus.

Words (and runs of them) are hashed into buckets. A bucket's gain compares how
often it is met in the target and in the documents; a document's weight is the
mean gain of its features. Adding Gumbel noise that depends only on a seed and
the document's id turns the highest scores into a draw without replacement, with
chances in proportion to the exponential of the weights. The lowest score drawn
is found by counting rows above thresholds, never by sorting all scores.
"""

from __future__ import annotations

import hashlib
import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.buffers import byte_view, extended, slices
from portpulse.llm.storage import stored

BUCKETS = 10_000
SEED = 2024
#: Documents of fewer words are scored but never drawn.
LEAST_WORDS = 20
#: Drawn share of the documents that are long enough, in percent.
PERCENT = 10
#: Bytes of one text that are split into words at a time.
BLOCK = 1 << 20
#: Thresholds that one counting job tries: as many as five halvings can ask for.
THRESHOLDS = 31

# A-Z become a-z; ASCII characters other than letters and digits separate words.
_PLAIN = bytes(
    c if c >= 128 or chr(c) in string.ascii_lowercase + string.digits else c + 32 if chr(c) in string.ascii_uppercase else 32
    for c in range(256)
)


def _features(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Block by block, the number of words and the hash of every run of 1 to
    ``longest`` consecutive words that ends in the block."""
    plain, at, before = text.translate(_PLAIN), 0, []
    while at < len(plain):
        end = plain.find(b" ", at + BLOCK)
        end = len(plain) if end < 0 else end
        words = [*before, *plain[at:end].split()]
        runs = words[len(before) :]
        for n in range(2, longest + 1):
            first = max(len(before) - n + 1, 0)
            runs += [b" ".join(words[k : k + n]) for k in range(first, len(words) - n + 1)]
        yield len(words) - len(before), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs))
        at, before = end, words[max(len(words) - longest + 1, 0) :]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, ends = byte_view(batch.column(batch.schema.get_field_index("text")))
    for k in range(batch.num_rows):
        yield data[ends[k] : ends[k + 1]].tobytes()


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task adds up
    its own documents; the driver gets one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in _texts(batch):
                for _, hashes in _features(text, longest):
                    counts += np.bincount(hashes % buckets, minlength=buckets)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of target share over document share, rounded
    down; one is added to every count."""
    n, every, sought = len(documents), float(documents.sum()), float(target.sum())
    ratios = (target + 1.0) * (every + n) / ((documents + 1.0) * (sought + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """A thousand times a Gumbel-distributed number, fixed by seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document. A null or
    wordless text has no features and weight 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            out = np.zeros((4, len(ids)), np.int64)
            for k, text in enumerate(_texts(batch)):
                words = features = total = 0
                for n, hashes in _features(text, longest):
                    words, features, total = words + n, features + len(hashes), total + int(gains[hashes % len(gains)].sum())
                weight = total // features if features else 0
                out[:, k] = words, features, weight, weight + noise(ids[k], seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], ["doc_id", "n_words", "n_features", "weight", "score"])

    source = docs.select("doc_id", "text")
    schema = extended(source.select("doc_id").schema, n_words="long", n_features="long", weight="long", score="long")
    return source.mapInArrow(run, schema)


def least_reaching(values: DataFrame, k: int) -> int:
    """The least value that at least ``k`` rows do not exceed, found by bisection.

    Each job counts the rows up to several thresholds, exactly; the range
    between the two that ``k`` lies between is searched next.
    """
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
        counts = values.agg(*[F.count_if(value <= F.lit(t)) for t in tried]).first()
        reached = [t for t, n in zip(tried, counts, strict=True) if n >= k]
        short = [t for t, n in zip(tried, counts, strict=True) if n < k]
        low, high = short[-1] + 1 if short else low, reached[0] if reached else high
    return low


def _ranked(drawn: DataFrame, order: list) -> DataFrame:
    """Number rows from 1 in ``order``: ranges of rows are sorted on their own, then
    shifted by the sizes of the ranges before them."""
    ranges = drawn.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    placed = stored(ranges.withColumns({"__range": F.shiftright(place, 33), "__at": place.bitwiseAND((1 << 33) - 1)}), "drawn")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range").count()  # one row per range
    shifts = sizes.select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift"))
    return placed.join(F.broadcast(shifts), "__range").withColumn("rank", F.col("__at") + F.col("__shift") + 1).drop("__range", "__at", "__shift")


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` to scored documents: 1, 2, ... for those drawn, else null.

    Drawn are the highest scores among documents of at least ``least_words``
    words, ``percent`` of their number rounded down; ties go to the smaller
    ``doc_id``, and a null id comes last. Of rows equal in both, any may be drawn.
    """
    scored = stored(scored, "scores")
    every = F.col("n_words") >= least_words
    k = scored.where(every).count() * percent // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    cutoff = -least_reaching(scored.where(every).select(-F.col("score")), k)
    above = scored.where(every & (F.col("score") > cutoff)).count()
    last = least_reaching(scored.where(every & (F.col("score") == cutoff)).select(doc), k - above)
    drawn = every & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (doc <= last)))
    ranked = _ranked(scored.where(drawn), [F.desc("score"), doc.asc()])
    # Repeated rows at the cutoff can be more than are left to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document,
    ranks for those drawn towards the texts of ``target``. Other columns of the
    two tables play no part; an empty target draws towards equal shares."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    return draw(score_documents(docs, gains, longest, seed), percent, least_words)


def drawn_documents(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The documents drawn by ``resample``, with their own columns."""
    return docs.join(resample(docs, target, **settings).where("rank is not null").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
