"""Removing byte strings that an earlier document already has.

A sparse suffix array of the whole table, sorted on the cluster. In every
string of ``LENGTH`` bytes the ``GRAM`` bytes with the smallest hash mark its
*anchor*, so equal strings have their anchors at equal places and only suffixes
that start at anchors need sorting. Anchors whose gram occurs once in the table
cannot lie in a repeated string and are left out.

Each task sorts the suffixes of its documents and sends them on as front-coded
runs: per suffix the length of the prefix it shares with the one before, and
the bytes after it. The runs of one range of grams are merged by a loser tree.
It knows how long a prefix each run's head shares with the last suffix put out,
so it compares bytes only where two heads share equally much, and only those
past the known prefix. The merged order comes with its common-prefix lengths;
suffixes that share enough bytes to the right, and whose bytes to the left
agree, hold the same string, and the smallest ``doc_id`` keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import byte_view, slices
from portpulse.llm.jaccard import keep_repeated_grams, with_turns
from portpulse.llm.rolling import mixed, range_hashes
from portpulse.llm.storage import stored

LENGTH = 50
GRAM = 20
#: A string's anchor is at most this many bytes after its start.
REACH = LENGTH - GRAM
#: Suffixes merged by one task, on average.
MERGE_ROWS = 200_000


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(row, place, low, high, gram)`` for each anchor: its text, its position
    in ``data``, the least and the most bytes by which the strings anchored
    there start before it, and the hash of its gram."""
    empty = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return empty
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(data, at, at + GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[rows + 1])
    if not len(start):
        return empty
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    rows = rows[start]
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (rows[1:] != rows[:-1])])
    last = np.r_[first[1:], len(start)] - 1
    place = place[first]
    return rows[first], place, place - start[last], place - start[first], grams[place]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in slices(batches):
            data, offsets = byte_view(batch.column("text"))
            rows, place, _, _, grams = anchors(data, offsets)
            ids = batch.column("doc_id").to_numpy()
            yield with_turns(pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(ids[rows]), pa.array((place - offsets[rows]).astype(np.int32))], ["gram", "doc_id", "at"]))


def _bits(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (np.int64(1) << (high + 1)) - (np.int64(1) << low)


def _surroundings(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``LENGTH`` bytes from each anchor on, and ``REACH`` before it, nearest first; zeros past a text's ends."""

    def bytes_at(index: np.ndarray) -> np.ndarray:
        inside = (index >= offsets[rows, None]) & (index < offsets[rows + 1, None])
        return np.where(inside, data[np.clip(index, 0, len(data) - 1)], 0).astype(np.uint8)

    return bytes_at(place[:, None] + np.arange(LENGTH)), bytes_at(place[:, None] - 1 - np.arange(REACH))


def _runs(parts: int):
    """Sorted, front-coded runs of the suffixes at the listed anchors, one per
    part and slice. Of equal surroundings within a slice only those of the
    smallest document travel; the others are already known to be repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                data, offsets = byte_view(batch.column("text"))
                rows, place, low, high, grams = anchors(data, offsets)
                listed = batch.column("places")
                owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(listed.offsets)))
                wanted = np.isin(place, np.asarray(listed.flatten()) + offsets[owner])
                rows, place, low, high, grams = (x[wanted] for x in (rows, place, low, high, grams))
                if not len(rows):
                    continue
                ids = batch.column("doc_id").to_numpy()[rows]
                right, left = _surroundings(data, offsets, rows, place)
                part = (mixed(grams) % np.uint64(parts)).astype(np.int64)
                words = np.c_[right, left, low.astype(np.uint8), high.astype(np.uint8)]
                words = np.pad(words, ((0, 0), (0, -words.shape[1] % 8))).view(">u8").astype(np.uint64)
                order = np.lexsort((ids, *words.T[::-1], part))
                new = np.r_[True, (words[order[1:]] != words[order[:-1]]).any(axis=1)]
                smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                later = ids[order] > smallest
                known, order = order[later], order[~later]
                at = place - offsets[rows]
                yield _marks(ids[known], at[known], _bits(low[known], high[known]))
                cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True])
                payload = []
                for a, b in pairwise(cuts.tolist()):
                    own = order[a:b]
                    other = right[own][1:] != right[own][:-1]
                    shared = np.r_[0, np.where(other.any(axis=1), other.argmax(axis=1), LENGTH)].astype(np.uint8)
                    tails = right[own][np.arange(LENGTH) >= shared[:, None]]
                    fields = (shared, tails, left[own], low[own].astype(np.uint8), high[own].astype(np.uint8), ids[own].astype(np.int64), at[own].astype(np.int64))
                    payload.append((int(part[own[0]]), b - a, b"".join(f.tobytes() for f in fields)))
                yield pa.RecordBatch.from_pylist([{"part": p, "n": n, "run": r} for p, n, r in payload], _SHAPE)

    return run


_SHAPE = pa.schema([("part", pa.int32()), ("n", pa.int32()), ("run", pa.binary()), ("doc_id", pa.int64()), ("at", pa.int64()), ("bits", pa.int64())])
_COLUMNS = "part int, n int, run binary, doc_id long, at long, bits long"


def _marks(ids: np.ndarray, at: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
    """Rows saying which strings around an anchor are repeats."""
    none = [pa.nulls(len(ids), f.type) for f in list(_SHAPE)[:3]]
    return pa.RecordBatch.from_arrays([*none, pa.array(ids, pa.int64()), pa.array(at, pa.int64()), pa.array(bits, pa.int64())], schema=_SHAPE)


def _decoded(n: int, run: bytes) -> tuple[np.ndarray, ...]:
    """A run's fields again, suffixes as whole rows."""
    raw = np.frombuffer(run, np.uint8)
    shared = raw[:n].astype(np.int64)
    tail_bytes = int((LENGTH - shared).sum())
    right = np.zeros((n, LENGTH), np.uint8)
    right[np.arange(LENGTH) >= shared[:, None]] = raw[n : n + tail_bytes]
    for column in range(LENGTH):
        source = np.maximum.accumulate(np.where(shared <= column, np.arange(n), 0))
        right[:, column] = right[source, column]
    rest = raw[n + tail_bytes :]
    left, rest = rest[: n * REACH].reshape(n, REACH), rest[n * REACH :]
    ids, at = rest[2 * n :].copy().view(np.int64).reshape(2, n)
    return shared, right, left, rest[:n].astype(np.int64), rest[n : 2 * n].astype(np.int64), ids, at


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of equally long strings by a loser tree.

    ``shared`` has, for each string, the length of the prefix it shares with the
    one before it in its run. Returns the merged order as ``(run, index)`` and
    each string's common prefix with the one before it there.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    place, known = [0] * size, [0] * size
    heads: list[bytes | None] = [r[0] if r else None for r in runs] + [None] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix is the one shared with the winner."""
        one, two = heads[a], heads[b]
        if two is None:
            return a, b
        if one is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        start = known[a]
        x, y = one[start:], two[start:]
        if x == y:
            known[max(a, b)] = len(one)
            return min(a, b), max(a, b)
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        common = start + len(x) - (differ.bit_length() + 7) // 8
        if x < y:
            known[b] = common
            return a, b
        known[a] = common
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    order, prefixes = [], []
    while heads[best] is not None:
        order.append((best, place[best]))
        prefixes.append(known[best])
        place[best] += 1
        more = place[best] < len(runs[best])
        heads[best] = runs[best][place[best]] if more else None
        known[best] = shared[best][place[best]] if more else 0
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, prefixes


def _merged(table: pa.Table) -> pa.Table:
    """Merge one part's runs and mark the strings that a smaller document has."""
    decoded = [_decoded(n, r) for n, r in zip(table.column("n").to_pylist(), table.column("run").to_pylist(), strict=True)]
    decoded.sort(key=lambda d: (int(d[5][0]), int(d[6][0])))
    strings = [[row.tobytes() for row in d[1]] for d in decoded]
    order, prefixes = merge_runs(strings, [d[0].tolist() for d in decoded])
    starts = np.cumsum([0, *(len(d[0]) for d in decoded)])
    order = np.array([starts[r] + k for r, k in order])
    _, _, left, low, high, ids, at = (np.concatenate(f)[order] for f in zip(*decoded, strict=True))
    prefixes = np.array(prefixes)
    bits, before = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.uint64)
    with np.errstate(over="ignore"):
        for back in range(REACH + 1):
            if back:
                before = mixed(before + left[:, back - 1] + np.uint64(1))
            rows = np.flatnonzero((low <= back) & (back <= high))
            if not len(rows):
                continue
            block = np.cumsum(prefixes < LENGTH - back).astype(np.uint64)
            key = mixed(block[rows] * np.uint64(0x9E3779B97F4A7C15) ^ before[rows])
            by_key = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(key[by_key]) != 0])
            smallest = np.repeat(np.minimum.reduceat(ids[rows[by_key]], first), np.diff([*first, len(rows)]))
            bits[rows[by_key]] |= (ids[rows[by_key]] > smallest).astype(np.int64) << back
    found = bits != 0
    return pa.Table.from_batches([_marks(ids[found], at[found], bits[found])]).select(["doc_id", "at", "bits"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the marked strings out of each text."""
    for batch in slices(batches):
        data, offsets = byte_view(batch.column("text"))
        out = []
        for row, (first, marks) in enumerate(zip(batch.column("first_id").to_pylist(), batch.column("marks"), strict=True)):
            text = data[offsets[row] : offsets[row + 1]]
            doc = batch.column("doc_id")[row].as_py()
            edges = np.zeros(len(text) + 1, np.int64)
            if first != doc and len(text) >= LENGTH:
                edges[[0, -1]] = 1, -1
            elif marks.is_valid:
                at, bits = (np.asarray(marks.values.field(k)) for k in (0, 1))
                which, back = np.nonzero(bits[:, None] >> np.arange(REACH + 1) & 1)
                np.add.at(edges, at[which] - back, 1)
                np.add.at(edges, at[which] - back + LENGTH, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = np.flatnonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1)
            out.append((doc, len(text), int(gone.sum()), len(spans), text[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    A byte is removed if any ``LENGTH``-byte string over it also starts in a
    document with a smaller ``doc_id``; strings are judged on the table as it
    is. ``kept`` holds the remaining bytes, which may split a character. Texts
    that are null or shorter than ``LENGTH`` lose nothing. Of equal texts only
    the first is searched; the others go whole.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    same = [F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"), F.octet_length("text").alias("size")]
    texts = stored(docs.select("doc_id", *same), "text-hashes")
    firsts = stored(texts.join(texts.groupBy("one", "two", "size").agg(F.min("doc_id").alias("first_id")), ["one", "two", "size"]).select("doc_id", "first_id"), "first-texts")
    copies = firsts.where("doc_id <> first_id").select("doc_id")

    single = docs.join(copies, "doc_id", "left_anti")
    met = keep_repeated_grams(single.mapInArrow(_anchor_rows, "gram long, doc_id long, at int, turn byte"))
    places = stored(met.groupBy("doc_id").agg(F.collect_list("at").alias("places")), "anchors")
    rows = places.agg(F.sum(F.size("places"))).first()[0] or 0
    runs = stored(docs.join(places, "doc_id").mapInArrow(_runs(1 + rows // MERGE_ROWS), _COLUMNS), "suffix-runs")
    merged = runs.where("run is not null").select("part", "n", "run").groupBy("part").applyInArrow(_merged, "doc_id long, at long, bits long")
    marks = merged.unionByName(runs.where("run is null").select("doc_id", "at", "bits")).groupBy("doc_id").agg(F.collect_list(F.struct("at", "bits")).alias("marks"))
    return docs.join(firsts.join(marks, "doc_id", "left"), "doc_id").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
