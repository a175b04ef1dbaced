"""Documents that share most of their word shingles, as connected groups.

The documents and their distinct shingles form a sparse incidence matrix; the
product of the matrix with its transpose holds every pair's overlap. Forming
it whole would cost the square of each shingle's frequency, so it is taken in
two column blocks. Shingles have one fixed order, rare ones first. Two
documents of ``n`` and ``m`` shingles can only reach the similarity if they
share a shingle within the first ``n - ceil(t n) + 1`` and ``m - ceil(t m) + 1``
of that order (the *head* block). A shared shingle counts only if enough
shingles follow it in both documents for the overlap that their sizes call
for. In the smaller document that leaves a seventh of the shingles, so a
passage that many otherwise different documents quote makes no pairs. The
overlaps are summed per pair, pairs whose sum cannot reach the bound are
discarded, and the rest get their whole overlap from the full rows.

Large groups of near copies would still make a pair for every two members, so
the head block is multiplied twice: first every document against one leader
per shingle, then only members of groups that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import byte_view, slices
from portpulse.llm.components import components
from portpulse.llm.frequent import join_counted
from portpulse.llm.rolling import BASE, mixed, range_hashes
from portpulse.llm.storage import stored

WIDTH = 5
PERCENT = 75
#: Cells of the shingle frequency table, and the parts it is summed in.
CELL_BITS, CELL_PARTS = 22, 16
#: Parts that the rows of a very common shingle are spread over.
TURNS = 100
#: Up to so many documents are picked from the table by a broadcast of their ids.
BROADCAST_IDS = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A row of fewer words than ``width`` has its whole word sequence as its only
    shingle; a row without words has none.
    """
    data, offsets = byte_view(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    solid = np.r_[False, ~_SPACE[data], False]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins = solid[1:-1] & ~solid[:-2]
    begins[first] = solid[first + 1]
    stops = solid[1:-1] & ~solid[2:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    stops[lasts] = solid[lasts + 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    words = range_hashes(data, start, end, fold_case=True)
    bounds = np.searchsorted(start, offsets)
    step = np.uint64(BASE)
    long = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        long = long * step + words[k : k + len(long)]
    long = mixed(long)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(long[a : b - width + 1]))
        elif b > a:
            h = np.uint64(b - a)
            for w in words[a:b]:
                h = np.multiply(h, step, dtype=np.uint64) + w
            out.append(mixed(np.array([h], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _profiles(width: int):
    """Per document: set size and a 128-bit signature of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                sets = shingle_sets(batch.column("text"), width)
                one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                two = np.array([mixed(~s).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    ["doc_id", "n_shingles", "sign_a", "sign_b"],
                )

    return run


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_levels(docs: DataFrame, width: int = WIDTH) -> np.ndarray:
    """How common shingles are in each of 2^22 hash cells: 0 up to a usual
    number of documents, then one more for each doubling.

    Cells are counted and graded on the cluster; the driver gets one byte a
    cell, 4 MB for any input. The levels only set the order in which shingles
    are tried, never what counts as a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                found = np.concatenate(shingle_sets(batch.column("text"), width))
                total += np.bincount(_cell(found), minlength=len(total))
        small = np.minimum(total, 65535).astype(np.uint16)
        yield rows(dict(enumerate(small.reshape(CELL_PARTS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                parts[part] = parts.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        yield rows(parts)

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([c.tobytes() for c in parts.values()], pa.binary())], ["part", "counts"])

    shape = "part int, counts binary"
    summed = stored(docs.select("text").mapInArrow(count, shape).repartition(CELL_PARTS, "part").mapInArrow(add, shape), "shingle-counts")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(np.frombuffer(c.as_buffer(), np.int64).sum()) for c in batch.column("counts")]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64())], ["total"])

    mean = (summed.mapInArrow(total, "total long").agg(F.sum("total")).first()[0] or 0) / (1 << CELL_BITS)
    usual = max(mean + 4 * mean**0.5, 8.0)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(c.as_buffer(), np.int64) for c in batch.column("counts")]
            levels = [np.ceil(np.log2(np.maximum(c / usual, 1))).astype(np.int8).tobytes() for c in found]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(levels, pa.binary())], ["part", "levels"])

    table = np.zeros((CELL_PARTS, (1 << CELL_BITS) // CELL_PARTS), np.int8)
    for row in summed.mapInArrow(grade, "part int, levels binary").collect():
        table[row.part] = np.frombuffer(row.levels, np.int8)
    return table.ravel()


def _heads(width: int, percent: int, levels: np.ndarray):
    """The head block: each document's rarest shingles, as many as the
    similarity allows to be missing and one more. ``rest`` counts the document's
    shingles from this one on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches):
                heads, rests = [], []
                for found in shingle_sets(batch.column("text"), width):
                    size = len(found) - -(-percent * len(found) // 100) + 1
                    rests.append(len(found) - np.arange(min(size, len(found)), dtype=np.int32))
                    level = levels[_cell(found)]
                    heads.append((found if not level.any() else found[np.argsort(level, kind="stable")])[:size])
                sizes = [len(h) for h in heads]
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                yield with_turns(pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate(rests), pa.int32())],
                    ["gram", "doc_id", "rest"],
                ))

    return run


def with_turns(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Add ``turn``: 0 for rows whose ``gram`` is alone among the given ones, -1 for
    the first row of any other gram, and 1 to ``TURNS`` for the rest.

    Only turns up to 0 need to meet the same gram of other tasks, so a very common
    gram sends one row for each call there, and the others elsewhere."""
    gram = rows.column("gram").to_numpy()
    order = np.argsort(gram, kind="stable")
    same = np.r_[False, gram[order][1:] == gram[order][:-1], False]
    turn = np.empty(len(gram), np.int8)
    turn[order] = np.where(same[:-1], order % TURNS + 1, np.where(same[1:], -1, 0))
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(turn)], [*rows.schema.names, "turn"])


def keep_repeated_grams(rows: DataFrame) -> DataFrame:
    """The rows whose ``gram`` another row has too; takes ``with_turns``' result."""
    kept = rows.drop("turn").schema
    met = rows.repartition("gram", F.greatest("turn", F.lit(0))).sortWithinPartitions("gram")
    return met.mapInArrow(_repeated_grams, kept)


def _repeated_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that have a turn or a neighbour of the same gram, from sorted rows."""
    held, rows_open = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        gram = rows.column("gram").to_numpy()
        same = np.r_[rows_open, gram[1:] == gram[:-1], False]
        keep = same[:-1] | same[1:] | (rows.column("turn").to_numpy() != 0)
        names = [name for name in rows.schema.names if name != "turn"]
        yield rows.slice(0, len(gram) - 1).filter(pa.array(keep[:-1])).select(names)
        held, rows_open, last = rows.slice(len(gram) - 1), bool(same[-2]), bool(keep[-1])
    if held is not None and last:
        yield held.select(names)


def _overlaps(width: int, percent: int):
    """Pairs of whole texts whose shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in slices(batches, "text_a"):
                for part in slices(iter([batch]), "text_b"):
                    one, two = (shingle_sets(part.column(c), width) for c in ("text_a", "text_b"))
                    both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two, strict=True)]
                    near = [100 * o >= percent * (len(x) + len(y) - o) for x, y, o in zip(one, two, both, strict=True)]
                    yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that reach the similarity, by their whole rows. Texts
    travel, not shingles: they are shorter and compress."""
    pairs = stored(pairs, "possible-pairs")
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    small = ends.count() <= BROADCAST_IDS
    texts = stored(docs.join(F.broadcast(ends) if small else ends, "doc_id", "left_semi"), "possible-texts")
    left, right = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    near = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_overlaps(width, percent), "a long, b long")
    return stored(near, "links")


def _enough(rest: Column, sizes: Column, percent: int) -> Column:
    """Whether an overlap of ``rest`` reaches ``t (n + m) / (1 + t)``, given ``n + m``."""
    return (100 + percent) * rest.cast("long") >= percent * sizes.cast("long")


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Sum the shared head shingles of each pair ``(a, b, sizes, rest)`` and drop
    the pairs whose overlap cannot be large enough: it is at most the shingles
    summed and what follows the last of them."""
    summed = pairs.groupBy("a", "b", "sizes").agg(F.count(F.lit(1)).alias("shared"), F.min("rest").alias("rest"))
    return summed.where(_enough(F.col("shared") + F.col("rest") - 1, F.col("sizes"), percent)).select("a", "b")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Every document with its shingle count and its group.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns
    ``doc_id, n_shingles, component_id``. Documents are linked when their
    distinct shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Null and wordless texts have 0 shingles and no
    links. Copies share one row in the search. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.mapInArrow(_profiles(width), "doc_id long, n_shingles long, sign_a long, sign_b long"), "profiles")
    marks = ["n_shingles", "sign_a", "sign_b"]
    classes = profiles.where("n_shingles > 0").groupBy(*marks).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(classes, "classes")

    levels = shingle_levels(docs, width)
    heads = keep_repeated_grams(docs.mapInArrow(_heads(width, percent, levels), "gram long, doc_id long, rest int, turn byte"))
    sizes = firsts.select(F.col("first_id").alias("doc_id"), F.col("n_shingles").cast("int").alias("n"))
    early = _enough(F.col("rest"), 2 * F.col("n"), percent)
    heads = stored(heads.join(sizes, "doc_id").withColumn("early", early), "heads")
    leaders = stored(
        heads.groupBy("gram").agg(F.min(F.when(F.col("early"), F.struct("doc_id", "n", "rest"))).alias("lead"), F.count(F.lit(1)).alias("rows"))
        .where("lead is not null and rows > 1"),
        "leaders",
    )
    total = leaders.agg(F.sum("rows")).first()[0] or 0
    shared = stored(join_counted(heads, leaders, ["gram"], "rows", total).drop("rows"), "shared-shingles")
    to_leader = shared.where("doc_id <> lead.doc_id").select(
        F.least("doc_id", "lead.doc_id").alias("a"), F.greatest("doc_id", "lead.doc_id").alias("b"),
        (F.col("n") + F.col("lead.n")).alias("sizes"), F.least("rest", "lead.rest").alias("rest"),
    )
    links = _linked(_possible(to_leader.where(_enough(F.col("rest"), F.col("sizes"), percent)), percent), docs, width, percent)
    joined = components(links)

    members = stored(
        shared.join(joined, F.col("doc_id") == F.col("node"), "left")
        .select("gram", "doc_id", "n", "rest", "early", F.coalesce("component", "doc_id").alias("part")),
        "members",
    )
    parts = members.groupBy("gram", "part").agg(F.max("early").alias("early"), F.min("n").alias("n"), F.max("rest").alias("rest"))
    one, two = parts.where("early").alias("one"), parts.alias("two")
    apart = one.join(
        two,
        (F.col("one.gram") == F.col("two.gram"))
        & ((F.col("one.part") < F.col("two.part")) | ((F.col("one.part") > F.col("two.part")) & ~F.col("two.early")))
        & _enough(F.least("one.rest", "two.rest"), F.col("one.n") + F.col("two.n"), percent),
    ).select("one.gram", "one.part", F.col("two.part").alias("other"))
    left = members.select("gram", "part", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
    right = members.select("gram", F.col("part").alias("other"), F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"))
    opposite = apart.join(left, ["gram", "part"]).alias("l").join(
        right.alias("r"),
        (F.col("l.gram") == F.col("r.gram")) & (F.col("l.other") == F.col("r.other"))
        & _enough(F.least("rest_a", "rest_b"), F.col("n_a") + F.col("n_b"), percent),
    )
    across = opposite.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("n_a") + F.col("n_b")).alias("sizes"), F.least("rest_a", "rest_b").alias("rest")
    )
    more = _linked(_possible(across, percent), docs, width, percent)
    groups = components(links.union(more))

    firsts = firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(*marks, F.coalesce("component", "first_id").alias("component"))
    return profiles.join(firsts, marks, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
