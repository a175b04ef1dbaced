"""Line removal, token alignment and resampling against brute-force versions.

All texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from portpulse.llm import cuckoo
from portpulse.llm.alignment import Tokenizers, align_documents, link_support
from portpulse.llm.frequent import join_counted
from portpulse.llm.line_index import LineIndex
from portpulse.llm.queries import aligned_tokens, documents_like_benchmark, repeated_lines_removed
from portpulse.llm.resampling import _features, drawn_documents, least_reaching, resample

# The other columns have names that the operators use themselves.
SHAPE = "doc_id long, text string, lines int, rank string, aligned int, high int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def invented(n: int = 150) -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeést", k=rng.randint(2, 7))) for _ in range(300)]
    common = [" ".join(rng.choices(words, k=8)) for _ in range(12)]
    rows = []
    for k in range(n):
        lines = [rng.choice([*common, " ".join(rng.choices(words, k=rng.randint(0, 9)))]) for _ in range(rng.randint(1, 9))]
        lines = [rng.choice(["", " ", "\t"]) + (line.upper() if rng.random() < 0.2 else line) for line in lines]
        rows.append((k * 7 % 1000, "\n".join(lines), 1, "x", 2, 3))
    odd = [None, "", "\n\n", " \n", "short", "漢字" * 9, "漢字" * 10, "x" * 5000, "a▁b", "<|endoftext|> </s>", "don't  stop \n now\0"]
    rows += [(2000 + k, text, None, None, None, None) for k, text in enumerate(odd * 3)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SHAPE).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def without_lines(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    """Every document compared with every other, line by line."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(" \t\n\v\f\r"))].add(doc)
    out = {}
    for doc, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = lower(line.strip(" \t\n\v\f\r"))
            if len(key) < 20 or len(holders[key]) < 3 or doc == max(holders[key]):
                kept.append(line)
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def lines_of(df) -> dict[int, tuple[int, int, str]]:
    return {r.doc_id: tuple(r.lines) for r in df.collect()}


def test_lines_that_many_documents_repeat_go(docs, empty):
    got = LineIndex(docs.sparkSession).insert(docs).without_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "rank", "aligned", "high", "lines"]
    want = without_lines([(r.doc_id, r.text) for r in docs.collect()])
    assert lines_of(got) == want and sum(w[1] for w in want.values()) > 50
    assert LineIndex(docs.sparkSession).insert(empty).without_repeated_lines(empty).count() == 0


def test_deleting_documents_undoes_adding_them(spark, docs):
    first, later = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0")
    one = LineIndex(spark).insert(first)
    two = one.insert(later)
    assert lines_of(two.without_repeated_lines(docs)) == without_lines([(r.doc_id, r.text) for r in docs.collect()])
    three = two.insert(later).delete(later)  # adding again changes nothing
    want = without_lines([(r.doc_id, r.text) for r in first.collect()])
    assert lines_of(three.without_repeated_lines(first)) == want
    again = LineIndex(spark, three.root, three.steps)
    assert {tuple(r) for r in again.counts().collect()} == {tuple(r) for r in one.counts().collect()}
    left = sum(int((np.frombuffer(r.slots, np.uint16) > 0).sum()) for r in three._filters().collect())
    assert left == one.counts().where("n_docs >= 3").count()


def test_rows_without_or_with_the_same_id(spark):
    line = "the very same line of many words"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, line)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = LineIndex(spark).insert(table).without_repeated_lines(table)
    assert got.count() == 5 and got.agg(F.sum("lines.n_dropped")).first()[0] == 0
    table = table.union(spark.createDataFrame([(3, line)], table.schema))
    got = LineIndex(spark).insert(table).without_repeated_lines(table)
    assert sorted((r.doc_id or 0, r.lines.n_dropped) for r in got.collect()) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]


def test_cuckoo_filter_holds_what_was_put_in():
    keys = np.random.default_rng(1).integers(-(1 << 63), (1 << 63) - 1, (2, 60_000))
    slots = cuckoo.empty_filter(40_000)
    cuckoo.insert(slots, *keys[:, :50_000])
    assert cuckoo.contains(slots, *keys[:, :50_000]).all()
    assert cuckoo.contains(slots, *keys[:, 50_000:]).mean() < 0.01
    cuckoo.delete(slots, *keys[:, :20_000])
    assert cuckoo.contains(slots, *keys[:, 20_000:50_000]).all() and (slots > 0).sum() == 30_000
    cuckoo.delete(slots, *keys[:, 20_000:50_000])
    assert not slots.any()
    with pytest.raises(RuntimeError):
        cuckoo.insert(cuckoo.empty_filter(10), *keys[:, :1000])


def test_joining_common_keys_by_broadcast_changes_nothing(spark):
    rows = spark.range(1000).select(F.expr("if(id % 2 = 0, 0, id)").alias("k"), "id")
    table = rows.groupBy("k").agg(F.count("*").alias("n"))
    got = join_counted(rows, table, ["k"], "n", 1000, most=10)
    assert sorted((r.id, r.n) for r in got.collect()) == [(k, 500 if k % 2 == 0 else 1) for k in range(1000)]


@pytest.fixture(scope="module")
def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_aligned_tokens_equal_comparing_all_byte_ranges(docs, empty, tokenizer_files):
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(tokenizer_files[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}

    def cut(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        ends = np.cumsum([len(b) for _, b in tokens]).tolist()
        return [(i, end - len(b), end) for (i, b), end in zip(tokens, ends, strict=True)]

    want, pairs = {}, Counter()
    for row in docs.collect():
        text = " " + (row.text or "")
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text[1:]) for p in [two.id_to_piece(i)]]
        if not row.text or any(b"".join(t for _, t in side) != text.encode() for side in (a, b)):
            want[row.doc_id] = (0, 0, 0, [], "")
            continue
        a, b = cut(a), cut(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        pairs.update(links)
        cuts = [0, *sorted({e for _, _, e in a} & {e for _, _, e in b})]
        groups = ";".join(
            "|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b))
            for lo, hi in zip(cuts, cuts[1:], strict=False)
        )
        want[row.doc_id] = (len(a), len(b), len(cuts) - 1, links, groups)
    best = defaultdict(int)
    for (_, j), n in pairs.items():
        best[j] = max(best[j], n)

    aligned = align_documents(docs, Tokenizers.load(*tokenizer_files))
    rows = aligned.collect()
    assert len(rows) == len(want) and sum(w[0] == 0 for w in want.values()) >= 6
    for r in rows:
        n_a, n_b, n_groups, links, groups = want[r.doc_id]
        got = r.aligned
        assert (got.n_a, got.n_b, got.n_groups, got.n_links, got.groups) == (n_a, n_b, n_groups, len(links), groups)
        assert Counter(zip(got.link_a, got.link_b, strict=True)) == Counter(links)
    counted = link_support(aligned.select("doc_id", "aligned.link_a", "aligned.link_b"))
    assert counted.columns == ["doc_id", "n_best", "count_sum"]
    assert {r.doc_id: (r.n_best, r.count_sum) for r in counted.collect()} == {
        k: (sum(pairs[p] == best[p[1]] for p in w[3]), sum(pairs[p] for p in w[3])) for k, w in want.items()
    }
    none = align_documents(empty, Tokenizers.load(*tokenizer_files))
    assert link_support(none.select("doc_id", "aligned.link_a", "aligned.link_b")).count() == 0


def draws(rows: list[tuple[int, str | None]], target: list[str | None], percent: int = 10) -> dict[int, tuple]:
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    def bucket(word):
        return zlib.crc32(word.encode()) % 10_000

    have, want = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([t for _, t in rows], target))
    s, t = have.total(), want.total()
    scored = []
    for doc, text in rows:
        gains = [math.floor(1000 * math.log((want[b] + 1) * (s + 10_000) / ((have[b] + 1) * (t + 10_000)))) for b in map(bucket, words(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long[: percent * len(long) // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in scored}


def test_draws_equal_sorting_all_scores(docs, empty):
    spark, texts = docs.sparkSession, [(r.doc_id, r.text) for r in docs.collect()]
    items = [texts[3][1], texts[9][1], None, ""]
    target = spark.createDataFrame([(t, 1) for t in items], "text string, doc_id int")
    for percent in (10, 60, 100):
        got = resample(docs, target, percent)
        want = draws(texts, items, percent)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got.collect()} == want
    drawn = drawn_documents(docs, target, percent=60)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {k for k, w in draws(texts, items, 60).items() if w[3]}
    assert resample(empty, target).count() == 0 and resample(docs, target.limit(0)).count() == docs.count()


def test_draws_with_repeated_rows_and_no_ids(spark):
    text = " ".join(f"word{k}" for k in range(30))
    table = spark.createDataFrame([(5, text)] * 30 + [(None, text)] * 10, "doc_id long, text string")
    ranks = sorted(r.rank for r in resample(table, table, percent=50).collect() if r.rank)
    assert ranks == list(range(1, 21))


def test_least_value_that_enough_rows_reach(spark):
    rng = random.Random(3)
    values = sorted(rng.choice([rng.randint(-(10**15), 10**15), 7]) for _ in range(200))
    table = spark.createDataFrame([(v,) for v in values], "v long")
    assert [least_reaching(table, k) for k in (1, 90, 200)] == [values[0], values[89], values[199]]


def test_runs_of_words_across_blocks(monkeypatch):
    monkeypatch.setattr("portpulse.llm.resampling.BLOCK", 10)
    text = "One two-three FOUR, five six seven eight nine é ten"
    words = lower(text).replace("-", " ").replace(",", " ").split()
    want = Counter(zlib.crc32(" ".join(words[k : k + n]).encode()) for n in (1, 2, 3, 4) for k in range(len(words) - n + 1))
    parts = list(_features(text.encode(), 4))
    assert len(parts) > 3 and sum(n for n, _ in parts) == len(words)
    assert Counter(np.concatenate([h for _, h in parts]).tolist()) == want


def test_queries_over_a_folder_of_tables(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    items = [(k, t) for k, (_, t, *_) in enumerate(invented()[:5])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in repeated_lines_removed(spark, scratch).collect()}
    assert got == {k: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for k, (n, gone, kept) in without_lines(texts).items()}
    got = {r.doc_id: tuple(r)[1:] for r in documents_like_benchmark(spark, scratch).collect()}
    assert got == draws(texts, [t for _, t in items])
    rows = {r.doc_id: r for r in aligned_tokens(spark, scratch).collect()}
    assert len(rows) == len(texts) and all((r.n_a == 0) == (r.groups_sha256 == "") for r in rows.values())
