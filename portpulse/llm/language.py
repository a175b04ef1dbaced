"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes deep, with the
counts of the bytes that followed each context. A byte's probability comes from
the longest context: ``n / (total + distinct)`` if it was seen there; else the
escape probability ``distinct / (total + distinct)``, shared among the unseen
bytes in proportion to the next shorter context. All byte values are told apart,
but for ASCII capitals, digits and line breaks. The statistics are frozen after
training, so the code length of every run of bytes that was seen is worked out
once and kept in a hash table; that of any other run is the cost of escaping
from its context plus the code length in the shorter one. A text is scored by
the exact code length of each of its bytes; the shortest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.llm.buffers import byte_view, extended, slices
from portpulse.llm.storage import stored

ORDER = 3
#: Training texts per language, those with the smallest hash of their id.
SAMPLE_DOCS = 1000
#: Bytes scored at a time, so that they stay in the processor's cache.
BLOCK = 1 << 16

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # capitals
_FOLD[48:58] = 48  # digits
_FOLD[[9, 10, 11, 12, 13]] = 32


#: No run of UTF-8 bytes has this value.
_EMPTY = np.uint32(0xFFFFFFFF)


class RunTable:
    """A hash table from runs of bytes, as numbers, to rows of values."""

    def __init__(self, runs: np.ndarray, *values: np.ndarray) -> None:
        bits = max(4, int(2 * len(runs)).bit_length())
        self.shift = np.uint32(32 - bits)
        self.runs = np.full(1 << bits, _EMPTY, np.uint32)
        runs = runs.astype(np.uint32)
        slots, left = self._first(runs), np.arange(len(runs))
        while len(left):
            free = left[self.runs[slots[left]] == _EMPTY]
            self.runs[slots[free]] = runs[free]
            left = left[self.runs[slots[left]] != runs[left]]
            slots[left] = (slots[left] + 1) % len(self.runs)
        self.values = [np.zeros(len(self.runs), np.float32) for _ in values]
        for own, given in zip(self.values, values, strict=True):
            own[slots] = given

    def _first(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint32(2654435769)) >> self.shift).astype(np.int64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each run's slot, and the places of the runs that have none; the slot
        of those is empty and its values are zero."""
        slots = self._first(runs)
        held = self.runs[slots]
        other = np.flatnonzero(held != runs)
        missing = [other[held[other] == _EMPTY]]
        other = other[held[other] != _EMPTY]
        while len(other):
            slots[other] = (slots[other] + 1) % len(self.runs)
            held = self.runs[slots[other]]
            missing.append(other[held == _EMPTY])
            other = other[(held != runs[other]) & (held != _EMPTY)]
        return slots, np.concatenate(missing)


def _known(runs: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chances of the last bytes of distinct sorted runs, given those in the
    shorter context; their contexts, and the factor on the shorter context's
    chances for bytes that were not seen there."""
    contexts, first, distinct = np.unique(runs >> 8, return_index=True, return_counts=True)
    if not len(runs):
        return np.zeros(0), contexts, np.zeros(0)
    total = np.add.reduceat(counts, first)
    left = np.where(distinct < 256, np.maximum(1 - np.add.reduceat(shorter, first), 1e-12), 0)
    escape = np.where(left > 0, distinct / (total + distinct), 0)
    return counts / np.repeat(total, distinct) * np.repeat(1 - escape, distinct), contexts, escape / np.maximum(left, 1e-12)


class ByteContexts:
    """One language's code lengths, from the counts of its runs of ``ORDER + 1`` bytes."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray) -> None:
        def ends(size: int) -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(runs & ((1 << 8 * size) - 1), return_inverse=True)
            return found, np.bincount(place, counts, len(found))

        chance = np.full(256, 1 / 256)
        for size in (1, 2):
            found, n = ends(size)
            known, contexts, factor = _known(found, n, chance[found & 255])
            escapes = np.ones(256 ** (size - 1))
            escapes[contexts] = factor
            chance = np.outer(escapes, chance).ravel()
            chance[found] = known
        triples, n = ends(3)
        known, contexts, factor = _known(triples, n, chance[triples & 0xFFFF])
        pair_escapes = np.ones(1 << 16)
        pair_escapes[contexts] = factor
        order = np.argsort(runs)
        runs, counts = runs[order], counts[order]
        longest, contexts, factor = _known(runs, counts, known[np.searchsorted(triples, runs & 0xFFFFFF)])
        every = np.union1d(triples, contexts)
        chances, escapes = pair_escapes[every >> 8] * chance[every & 0xFFFF], np.ones(len(every))
        chances[np.searchsorted(every, triples)] = known
        escapes[np.searchsorted(every, contexts)] = factor
        self.pairs, self.pair_escapes = (-np.log2(np.maximum(x, 1e-300)).astype(np.float32) for x in (chance, pair_escapes))
        self.triples = RunTable(every, -np.log2(chances), -np.log2(np.maximum(escapes, 1e-300)))
        self.longest = RunTable(runs, -np.log2(longest))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of each run's last byte after the bytes before it."""
        slots, new = self.longest.find(runs)
        bits = self.longest.values[0][slots]
        if len(new):
            runs = runs[new]
            ends = runs & np.uint32(0xFFFFFF)
            slots, newer = self.triples.find(ends)
            shorter = self.triples.values[0][slots]
            ends = ends[newer]
            shorter[newer] = self.pair_escapes[ends >> np.uint32(8)] + self.pairs[ends & np.uint32(0xFFFF)]
            bits[new] = shorter + self.triples.values[1][self.triples.find(runs >> np.uint32(8))[0]]
        return bits


@dataclass
class LanguageModel:
    """The languages in order, and the byte contexts of each."""

    languages: list[str]
    contexts: list[ByteContexts]


def _runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``ORDER + 1`` bytes that end at each byte, as a number; every text is
    preceded by spaces."""
    folded = _FOLD[data].astype(np.uint32)
    runs = folded.copy()
    full = np.diff(offsets) > 0
    starts, ends = offsets[:-1][full], offsets[1:][full]
    for k in range(1, ORDER + 1):
        before = np.full(len(folded), 32, np.uint32)
        before[k:] = folded[:-k]
        for j in range(k):
            before[(starts + j)[starts + j < ends]] = 32
        runs |= before << np.uint32(8 * k)
    return runs


def train_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without text or language are skipped.

    At most ``sample_docs`` texts per language are read, whole; the counts are
    summed on the cluster. The ids are thinned to about twice that number before
    they are ranked, so a language of any size ranks equally few.
    """
    known = labelled.where("lang is not null and text is not null")
    ids = stored(known.select("doc_id", "lang"), "labelled-ids")
    # One row per language, as in the model itself, so it can be broadcast.
    shares = ids.groupBy("lang").agg((F.lit(2 * sample_docs + 50) / F.count(F.lit(1))).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    order = Window.partitionBy("lang").orderBy(F.shiftrightunsigned(F.xxhash64("doc_id"), 11), "doc_id")
    thinned = ids.join(F.broadcast(shares), "lang").where(draw < F.col("share"))
    chosen = thinned.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs)
    # At most sample_docs ids per language, so they can be broadcast.
    sample = stored(known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("lang", "text"), "language-sample")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, place = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            data, offsets = byte_view(batch.column("text"))
            runs, owner = _runs(data, offsets), np.repeat(place, np.diff(offsets))
            for k, lang in enumerate(names):
                found, n = np.unique(runs[owner == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["lang", "run", "n"])

    rows = sample.mapInArrow(runs_of, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    own = (rows.filter(pc.equal(rows["lang"], lang)) for lang in languages)
    return LanguageModel(languages, [ByteContexts(r["run"].to_numpy(), r["n"].to_numpy()) for r in own])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the documents.

    ``score`` is the winner's share of the languages' total probability, 0 to
    1. A text that is null or has no letter gets ``und`` and 0, as does every
    text if the model has no language. Equal code lengths go to the language
    that sorts first. Only ``text`` is read; columns that already have the new
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            texts = batch.column("text")
            data, offsets = byte_view(texts)
            names, scores = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            if known.languages and len(data):
                runs, full = _runs(data, offsets), np.diff(offsets) > 0
                bits = np.zeros((batch.num_rows, len(known.languages)))
                for k, contexts in enumerate(known.contexts):
                    lengths = np.concatenate([contexts.bits(runs[at : at + BLOCK]) for at in range(0, len(runs), BLOCK)])
                    bits[full, k] = np.add.reduceat(lengths, offsets[:-1][full], dtype=np.float64)
                best = bits.argmin(axis=1)
                gap = (bits - bits.min(axis=1, keepdims=True)) * np.log(2)
                letters = np.r_[0, np.cumsum((data | 32) - np.uint8(97) < 26)]
                spoken = letters[offsets[1:]] > letters[offsets[:-1]]
                for k in np.flatnonzero(~spoken & (np.diff(offsets) > 0)):
                    spoken[k] = any(map(str.isalpha, texts[int(k)].as_py()))
                names = np.where(spoken, np.array(known.languages, object)[best], "und")
                scores = np.where(spoken, 1 / np.exp(-gap).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, extended(docs.schema, lang_pred="string", score="double"))
