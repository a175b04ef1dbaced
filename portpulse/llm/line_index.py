"""Removing lines that many documents repeat, with documents coming and going.

The index has three tables on shared storage. ``references`` says which document
holds which line; ``counts`` has, for every line, the number of documents and
the largest document id; ``filters`` holds one cuckoo filter for each shard of
the lines, with the lines that are repeated now. Adding or deleting documents
changes the counts of their lines only, and puts lines into the filters or takes
them out as they become repeated or stop being so. So deleting a document undoes
exactly what adding it did.

Lines of new texts are tested against the filters first; what passes, a small
part, is looked up in the exact counts. A false hit of a filter therefore never
removes a line. Lines are known by 128-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.llm import cuckoo
from portpulse.llm.buffers import byte_view, extended, slices
from portpulse.llm.frequent import join_counted
from portpulse.llm.storage import stored
from portpulse.session import new_run_dir

#: Lines of fewer characters are never removed.
LEAST_LENGTH = 20
#: A line is repeated if so many documents hold it.
LEAST_DOCUMENTS = 3
#: Lines in one shard, on average; its filter has room for twice as many.
SHARD_LINES = 1 << 17

KEY = ["high", "low"]
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_BLANK = b" \t\n\v\f\r"
_LINES = "struct<n_lines:bigint,n_dropped:bigint,kept:string>"


def _hash(line: bytes) -> bytes | None:
    """The key of a line without blanks around it and in lower case; None if short."""
    import xxhash

    if len(line) < LEAST_LENGTH or not line.isascii() and len(line.decode(errors="replace")) < LEAST_LENGTH:
        return None
    return xxhash.xxh3_128_digest(line)


def _plain_lines(text: bytes) -> list[bytes]:
    return [line.strip(_BLANK) for line in text.translate(_LOWER).split(b"\n")]


def line_references(docs: DataFrame) -> DataFrame:
    """``high, low, doc_id``: the distinct long lines of each document with an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, ends = byte_view(batch.column(1))
            keys, counts = [], []
            for k in range(batch.num_rows):
                own = [h for line in set(_plain_lines(data[ends[k] : ends[k + 1]].tobytes())) if (h := _hash(line))]
                keys += own
                counts.append(len(own))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), counts)))
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), ids], [*KEY, "doc_id"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(run, "high long, low long, doc_id long")


def _cut(docs: DataFrame) -> DataFrame:
    """Replace ``__gone``, the keys to drop, by what is left of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, ends = byte_view(batch.column(batch.schema.get_field_index("text")))
            gone = batch.column(batch.schema.get_field_index("__gone"))
            n_lines, n_dropped, kept = [], [], []
            for k in range(batch.num_rows):
                text = data[ends[k] : ends[k + 1]].tobytes()
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if gone[k].is_valid:
                    pairs = gone[k].values
                    drop = {a.tobytes() for a in np.stack([pairs.field(name).to_numpy() for name in KEY], axis=1)}
                    lines = [line for line, plain in zip(lines, _plain_lines(text), strict=True) if _hash(plain) not in drop]
                    text = b"\n".join(lines)
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(text)
            left = pa.StructArray.from_arrays(
                [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["n_lines", "n_dropped", "kept"],
            )
            rest = [(c, n) for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "__gone"]
            yield pa.RecordBatch.from_arrays([*(c for c, _ in rest), left], [*(n for _, n in rest), "lines"])

    return docs.mapInArrow(run, extended(docs.drop("__gone").schema, lines=_LINES))


def _update_filter(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    slots = np.frombuffer(old["slots"].iloc[0], np.uint16).reshape(-1, cuckoo.WIDTH).copy() if len(old) else cuckoo.empty_filter(2 * SHARD_LINES)
    for repeated, change in ((False, cuckoo.delete), (True, cuckoo.insert)):
        rows = changes[changes["repeated"] == repeated]
        change(slots, rows["high"].to_numpy(), rows["low"].to_numpy())
    return pd.DataFrame({"shard": [key[0]], "slots": [slots.tobytes()]})


def _passing(key: tuple, filters: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    if not len(filters):
        return lines[:0]
    slots = np.frombuffer(filters["slots"].iloc[0], np.uint16).reshape(-1, cuckoo.WIDTH)
    return lines[cuckoo.contains(slots, lines["high"].to_numpy(), lines["low"].to_numpy())]


class LineIndex:
    """The state after some steps, each an addition or a deletion of documents.

    ``root`` is a folder on shared storage, by default a new one; to go on with
    an index later, open it with its root and number of steps. A step that
    failed half-way leaves files that a repeated step does not overwrite: remove
    them, or start anew elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, steps: int = 0, least_documents: int = LEAST_DOCUMENTS) -> None:
        self.spark, self.root, self.steps, self.least = spark, root or new_run_dir(spark, "line-index"), steps, least_documents

    def _table(self, name: str, schema: str, steps: int | None = None) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/step={self.steps if steps is None else steps}")

    def counts(self) -> DataFrame:
        """``high, low, n_docs, last_doc`` of every line that a document holds."""
        return self._table("counts", "high long, low long, n_docs long, last_doc long")

    def _filters(self) -> DataFrame:
        return self._table("filters", "shard long, slots binary")

    def _references(self) -> DataFrame:
        log = self.spark.read.schema("high long, low long, doc_id long, held boolean, step int").parquet(f"{self.root}/references")
        return log.where(F.col("step") <= self.steps)

    def _shards(self, lines: int) -> int:
        return 1 << max(-(-lines // SHARD_LINES) - 1, 0).bit_length()

    def _shard(self, shards: int) -> Column:
        return F.col("high").bitwiseAND(shards - 1).alias("shard")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Rows that share an id are one document; rows without an
        id, null texts and short lines leave no trace."""
        return self._apply(line_references(docs).withColumn("held", F.lit(True)))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take out the documents whose ``doc_id`` is in the table; others are ignored."""
        if not self.steps:
            return self
        gone = self._references().join(doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_semi")
        return self._apply(gone.select(*KEY, "doc_id").distinct().withColumn("held", F.lit(False)))

    def _apply(self, changes: DataFrame) -> LineIndex:
        after = LineIndex(self.spark, self.root, self.steps + 1, self.least)
        changes.write.parquet(f"{self.root}/references/step={after.steps}")
        log, touched = after._references(), None
        if self.steps:
            touched = log.where(F.col("step") == after.steps).select(*KEY).distinct()
            log = log.join(touched, KEY, "left_semi")
        held = log.groupBy(*KEY, "doc_id").agg(F.max_by("held", "step").alias("held")).where("held")
        counts = held.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if touched is not None:
            counts = self.counts().join(touched, KEY, "left_anti").unionByName(counts)
        counts.write.parquet(f"{self.root}/counts/step={after.steps}")
        after._write_filters(self)
        return after

    def _write_filters(self, before: LineIndex) -> None:
        """Update the filters with the lines that changed sides; build them anew
        when the number of shards has to change."""
        repeated = F.col("n_docs") >= self.least
        shards = self._shards(self.counts().count())
        changes = self.counts().where(repeated).select(*KEY, F.lit(True).alias("repeated"))
        old = self.spark.createDataFrame([], "shard long, slots binary")
        if before.steps and self._shards(before.counts().count()) == shards:
            was = before.counts().where(repeated).select(*KEY, F.lit(False).alias("repeated"))
            changes = changes.join(was, KEY, "left_anti").unionByName(was.join(changes, KEY, "left_anti"))
            old = before._filters()
        grouped = changes.select("*", self._shard(shards)).groupBy("shard")
        filters = old.groupBy("shard").cogroup(grouped).applyInPandas(_update_filter, "shard long, slots binary")
        filters.write.parquet(f"{self.root}/filters/step={self.steps}")

    def repeated_lines(self, references: DataFrame) -> DataFrame:
        """``high, low, n_docs, last_doc`` of the repeated lines among ``references``."""
        shards = self._shards(self.counts().count())
        lines = references.select(*KEY).distinct().select("*", self._shard(shards))
        passing = self._filters().groupBy("shard").cogroup(lines.groupBy("shard")).applyInPandas(_passing, "high long, low long, shard long")
        return self.counts().where(F.col("n_docs") >= self.least).join(passing.select(*KEY), KEY)

    def without_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Add ``lines`` to documents of the index: ``n_lines``, ``n_dropped`` and
        ``kept``, the text without its repeated lines.

        The document with the largest id among those holding a line keeps it.
        A null or empty text is one empty line; a row without an id keeps all
        its lines. An older column ``lines`` is replaced.
        """
        references = stored(line_references(docs), "lines").distinct()
        repeated = stored(self.repeated_lines(references), "repeated-lines")
        total = repeated.agg(F.sum("n_docs")).first()[0] or 0
        found = join_counted(references, repeated, KEY, "n_docs", total).where(F.col("doc_id") < F.col("last_doc"))
        gone = found.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list(F.struct(*KEY)).alias("__gone"))
        joined = docs.drop("lines").join(gone, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
        return _cut(joined)
