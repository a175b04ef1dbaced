"""Corpus jobs against brute-force versions, on small tables made up here.

Texts, personal data and credentials are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from portpulse.llm import suffixes
from portpulse.llm.components import components
from portpulse.llm.decontamination import find_benchmark_text, without_benchmark_documents, without_benchmark_spans
from portpulse.llm.jaccard import similar_groups
from portpulse.llm.language import ByteContexts, identify_language, train_language_model
from portpulse.llm.licences import TEMPLATES, find_licences
from portpulse.llm.neighbours import nearest
from portpulse.llm.pieces import PieceModel, decode_documents, encode_documents
from portpulse.llm.pii import GIVEN, _styled, replace_personal_data, surrogate_table
from portpulse.llm.secret_scan import find_secrets, labelled_findings, pattern_spans, train_secret_model
from portpulse.llm.sharding import shard_documents

SHAPE = "doc_id long, text string, lang string, score int, hits string"


def invented_texts() -> list[str | None]:
    """Prose of random words with copies, near copies, one shared passage and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeést", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    for k in range(12):
        texts.append(f"{texts[k]} {passage} {texts[k + 1]}")
        changed = texts[20].split()
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[5], texts[5], texts[5].upper(), None, "", " \n\t", "one", "one", "Two words", "a b c d e", "\0 nul", "x" * 3000, "漢字 " * 40]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3 + 1, t, "aa", 1, "clash") for k, t in enumerate(invented_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SHAPE).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_groups_of_near_copies_equal_comparing_all_pairs(docs, empty):
    sets = {}
    for row in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(row.text))
        sets[row.doc_id] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if group[b] < group[a] and one and 100 * len(one & two) >= 75 * len(one | two):
                    group[a], changed = group[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}
    assert similar_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 40)] + [(5, 5), (70, 60)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {k: 10 for k in range(10, 41)} | {60: 60, 70: 60}


def test_benchmark_text_equals_a_plain_search(spark, docs, empty):
    texts = [t for t in invented_texts() if t]
    items = [(1, texts[2]), (2, " ".join(texts[60].split()[5:25])), (10, "Two words"), (None, "one"), (4, None), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k : k + 10])] |= {str(item)} if item is not None else set()
    clean = set()
    for row in find_benchmark_text(docs, benchmark).collect():
        w, hits, found = words(row.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hits |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        assert (row.found.n_words, row.found.hits, row.found["items"]) == (len(w), sorted(hits), sorted(found))
        if not hits:
            clean.add(row.doc_id)
    kept = without_benchmark_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == clean
    # Columns that are named like the search's own are left alone.
    clash = docs.select("*", *[F.lit(7).alias(c) for c in ("found", "met", "n_words", "at", "run", "window", "items", "source", "hash")])
    assert find_benchmark_text(clash, benchmark).where("found.n_words >= 0 and met = 7 and n_words = 7").count() == docs.count()
    assert without_benchmark_documents(clash, benchmark).where("found = 7 and hash = 7").count() == len(clean)
    cut = without_benchmark_spans(docs, benchmark)
    assert cut.count() == docs.count()
    before = {r.doc_id: r.text for r in docs.collect()}
    for row in cut.collect():
        assert (row.text == before[row.doc_id]) == (row.doc_id in clean)
    assert find_benchmark_text(empty, benchmark).count() == 0
    assert without_benchmark_documents(docs, benchmark.limit(0)).count() == docs.count()


def test_repeated_strings_equal_a_dictionary_of_all_strings(docs, empty):
    first, want = {}, {}
    for doc, text in sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect()):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - suffixes.LENGTH + 1):
            if first.setdefault(text[k : k + suffixes.LENGTH], doc) < doc:
                gone[k : k + suffixes.LENGTH] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[doc] = (len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeated_strings(docs).collect()}
    assert got == want
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_loser_tree_merges_runs_and_common_prefixes():
    rng = random.Random(7)
    for runs in (0, 1, 2, 5):
        strings = [sorted(bytes(rng.choices(b"ab\0", k=6)) for _ in range(rng.randint(0, 30))) for _ in range(runs)]

        def common(a: bytes, b: bytes) -> int:
            return next((k for k in range(6) if a[k] != b[k]), 6)

        shared = [[0, *(common(a, b) for a, b in zip(r, r[1:], strict=False))] for r in strings]
        order, prefixes = suffixes.merge_runs(strings or [[]], shared or [[]])
        merged = [strings[r][k] for r, k in order]
        assert merged == sorted(s for r in strings for s in r)
        assert prefixes[1:] == [common(a, b) for a, b in zip(merged, merged[1:], strict=False)]


def test_surrogates_are_consistent_distinct_and_in_format(spark, empty):
    rows = [(1, "Mr. John Smith, john.12@mail.com, +1 (132) 555-1352, 4795 5229 3596 1213"), (2, "JOHN.12@MAIL.COM or 10.2.3.4; Mrs. Ann Lee"), (3, None), (4, ""), (5, "clean text 12")]
    rows += [(k, f"user{k}@mail.com 4000{k:012d}") for k in range(10, 300)]
    people = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(people, "key").collect()}
    assert got[1].n_replaced == 4 and "Smith" not in got[1].text and got[1].text.startswith("Mr. ")
    assert re.search(r", [a-z]{4}\.\d\d@\w+\.example, \+\d \(\d{3}\) \d{3}-\d{4}, 4\d{3} \d{4} \d{4} \d{4}$", got[1].text)
    digits = [int(d) for d in got[1].text[-19:].replace(" ", "")]
    assert sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    mail = re.search(r"\S+@\w+\.example", got[1].text)[0]
    assert got[2].text.startswith(mail.upper()) and "Mrs. " in got[2].text
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "clean text 12")
    new = [w for k in range(10, 300) for w in got[k].text.split()]
    assert len(set(new)) == len(new) == 580 and not set(new) & {w for _, t in rows if t for w in t.split()}
    assert replace_personal_data(empty, "key").count() == 0


def test_surrogates_are_found_where_real_numbers_fill_the_format(spark):
    # Invented numbers: 60,000 of the 100,000 with five digits, and 5,000 people of one surname.
    numbers = spark.range(60_000).selectExpr("'phone' AS kind", "lpad(string(id), 5, '1') AS who").distinct()
    people = spark.range(5_000).selectExpr("'name' AS kind", "concat('m x', id, ' lee') AS who")
    for identities in (numbers, people):
        got = surrogate_table(identities, "key").cache()
        n = identities.count()
        assert got.count() == n == got.select(F.lower("surrogate")).distinct().count()
        assert got.join(identities.select(F.col("who").alias("surrogate")), "surrogate", "left_semi").isEmpty()
    row = spark.createDataFrame([("+123-45", "1234567")], "mention string, new string")
    assert row.select(_styled(F.col("mention"), F.lit("phone"), F.col("new"))).first()[0] == "+123-4567"


def test_names_are_replaced_wherever_a_document_repeats_them(spark):
    # Invented people.
    rows = [
        (1, "Mr. John Smith called. Smith said that SMITH's brother John F. Smith knows Blacksmith."),
        (2, "Prof. Dr. Okonkwo met Mary Jones; Jones thanked Okonkwo."),
        (3, "Mrs. Smith wrote to Mr. Smith."),
        (4, "A smith and Smith are not named here. The General Public License."),
    ]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    one = re.fullmatch(r"Mr\. (\w+) (\w+) called\. (\w+) said that (\w+)'s brother \w+ (\w+) knows Blacksmith\.", got[1].text)
    assert one and one[2] == one[3] == one[4].capitalize() == one[5] != "Smith" and one[1] != "John" and got[1].n_replaced == 4
    two = re.fullmatch(r"Prof\. Dr\. (\w+) met (\w+) (\w+); (\w+) thanked (\w+)\.", got[2].text)
    assert two and two[1] == two[5] != "Okonkwo" and two[3] == two[4] != "Jones" and two[2] in GIVEN["f", "latin"] and got[2].n_replaced == 4
    assert got[3].text == f"Mrs. {one[2]} wrote to Mr. {one[2]}."
    assert (got[4].text, got[4].n_replaced) == (rows[3][1], 0)


def test_pieces_restore_every_text_and_score_best(docs, empty):
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode_documents(encode_documents(docs, model), model)
    assert all(r.decoded == r.text and (r.piece_ids is None) == (r.text is None) for r in both.collect())
    scores = {p: s for p, s, _ in model.pieces}
    by_id = {i: s for _, s, i in model.pieces}
    for text in [t for t in invented_texts() if t and re.fullmatch("[a-zA-Z ]+", t)][:30]:
        best = [0.0]
        for end in range(1, len(text) + 2):
            part = (" " + text)[:end]
            best.append(max(best[k] + scores[part[k:]] for k in range(max(0, end - 16), end) if part[k:] in scores))
        assert sum(by_id[i] for i in model.encode(text)) == pytest.approx(best[-1])
    for text in ["", " ", "a\n\nb  c ", "▁ literal", "🎉\0é"]:
        assert model.decode(model.encode(text)) == text
    assert encode_documents(empty, model).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "ein", "er"], "cc": ["да", "не", "ко", "ра"]}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30)), lang) for k, lang in enumerate(list(kinds) * 30)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "", None), (903, "dada kalo lone", None)], "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 60 or doc_id >= 900"))
    got = {r.doc_id: r for r in identify_language(table, model).collect()}
    assert all(got[k].lang_pred == lang and 0.99 < got[k].score <= 1 for k, _, lang in rows)
    assert [got[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    nothing = train_language_model(empty)
    assert {r.lang_pred for r in identify_language(table, nothing).collect()} == {"und"}


def test_languages_with_rare_bytes_are_told_apart(spark):
    rng = random.Random(5)
    # The first language has most of the text and uses every printable character.
    rows = [(k, "".join(rng.choices([chr(c) for c in range(32, 127)], k=2000)), "aa") for k in range(60)]
    for lang, letters in (("el", "αβγδεζηθικ"), ("he", "אבגדהוזחטי")):
        rows += [(len(rows) + k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(6)), lang) for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id % 2 = 0"))
    assert all(r.lang_pred == r.lang and r.score > 0.99 for r in identify_language(table, model).collect())


def test_byte_chances_add_up_in_every_context():
    text = np.frombuffer("aba abc äöä ab ".encode() * 3 + bytes(range(128)), np.uint8).astype(np.int64)
    runs, counts = np.unique(text[:-3] << 24 | text[1:-2] << 16 | text[2:-1] << 8 | text[3:], return_counts=True)
    contexts = ByteContexts(runs, counts)
    for context in (b"aba", b" ab", b"xab", b"xya", b"\xc3\xa4\xc3", b"\xd7\x90\xd7"):
        after = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-contexts.bits(after.astype(np.uint32)).astype(float)).sum() == pytest.approx(1, abs=1e-5)


def test_secrets_by_pattern_and_by_network(spark, empty):
    rng = random.Random(4)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]
    # Invented keys in prose; the last ones have no assignment and a gap in the hex run.
    rows = [(k, f'é text token = "{key}" more {"wordsandwords" * 2}{k % 7 * "a"}') for k, key in enumerate(keys)]
    rows += [(200, "AKIA" + "Q7" * 9), (201, "API_KEY: abcdef"), (202, "token=short"), (203, "toKen: a1"), (204, None), (205, ""), (206, f"see {keys[0][:19]}Z{keys[1][:20]} there")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_secret_model(labelled_findings(table))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(table, model).collect()}
    assert got[0] == [("assign", 7, 56), ("hex", 16, 56)]
    assert got[200] == [("access", 0, 22)] and got[201] == [("assign", 0, 15)]
    assert [got[k] for k in (203, 204, 205)] == [[], [], []]
    assert got[206] == [("model", 4, 44)]
    assert train_secret_model(labelled_findings(empty)) is None and find_secrets(empty, None).count() == 0


def test_secrets_late_in_a_long_candidate(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(82)]
    # Invented keys and paths; the last two have a gap in the hex run.
    path = "/".join(["words", "andmore", "wordsand", "plain"] * 4)
    rows = [(k, f'text token = "{key}" more {"wordsandwords" * 2}{k % 7 * "a"} in {path[k % 9 :]}/x') for k, key in enumerate(keys[:80])]
    rows += [(200, f"see {path}/{keys[80][:19]}Z{keys[81][:20]} there"), (201, f"see {path}/plain/words there")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_secret_model(labelled_findings(table))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(table, model).collect()}
    assert got[200] == [("model", 4, 4 + len(path) + 41)] and got[201] == []


def test_two_secrets_in_one_run_of_characters_are_both_found(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]
    # Invented keys; in the last rows one follows an access key, or a plain word does.
    rows = [(k, f'text token = "{key}" more {"wordsandwords" * 2}{k % 7 * "a"}') for k, key in enumerate(keys)]
    access = "AKIA" + "Q7" * 9
    rows += [(200, f"see {access}/{keys[0][:19]}Z{keys[1][:20]} there"), (201, f"see {access}/{'wordsandwords' * 2} there")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(table, train_secret_model(labelled_findings(table))).collect()}
    assert got[200] == [("access", 4, 26), ("model", 26, 67)] and got[201] == [("access", 4, 26)]


def test_patterns_of_secrets_equal_a_plain_search(spark):
    rng = random.Random(10)
    bits = ["token", "API_KEY", "secret", "=", ": ", "'", '"', " ", "AKIA", "0af", "Q7", "é", "ABCDEF0123", "deadbeef", "x/y", "\n", "a.b"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 40))) for _ in range(400)]

    def run(text: str, at: int, letters: str) -> int:
        while at < len(text) and text[at] in letters:
            at += 1
        return at

    def assigned(text: str, at: int) -> tuple[int, int] | None:
        """End and value's length of an assignment that starts here."""
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(word)].lower() == word:
                k = at + len(word)
                k = run(text, k + (text[k : k + 1] in ("'", '"')), " ")
                if text[k : k + 1] in ("=", ":"):
                    k = run(text, k + 1, " ")
                    k += text[k : k + 1] in ("'", '"')
                    end = run(text, k, string.ascii_letters + string.digits + "+/_.=-")
                    return (end, end - k) if end > k else None
        return None

    for text in texts:
        want = []
        at = 0
        while at < len(text):
            found = assigned(text, at)
            if found and found[1] >= 6:
                want.append((at, 0, found[0]))
            at = found[0] if found else at + 1
        for kind, lead, letters, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 20), (2, "", "0123456789abcdef", 24)):
            at = 0
            while at < len(text):
                end = run(text, at + len(lead), letters) if text.startswith(lead, at) else at
                if end - at >= least:
                    want.append((at, kind, end))
                at = max(end if end > at + len(lead) else at + 1, at + 1)
        assert pattern_spans(text) == sorted(want), text


def test_licences_by_line_and_by_text(spark, empty):
    rows = [(1, "Some prose.\nreleased under the MIT license\nMore."), (2, "Licensed under CC BY-NC 4.0."), (3, "license"), (4, None), (5, ""), (6, "This program is free software; you can redistribute it"), (7, "Licensed under CC BY 4.0")]
    got = {r.doc_id: [(m.line, m.licence) for m in r.licences] for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [(2, "MIT")], 2: [(0, "CC-BY-NC-4.0")], 3: [], 4: [], 5: [], 6: [], 7: [(0, "CC-BY-4.0")]}
    assert find_licences(empty).count() == 0


def test_licences_wrapped_over_lines_or_inside_a_line(spark):
    code = "\n".join(f"value_{k} = compute(value_{k - 1})" for k in range(150))
    long = [(name, text) for name, text in TEMPLATES if len(text) > 150]
    rows = [(k, "\n".join(f"# {line}" for line in textwrap.wrap(text, 76)) + f"\n{code}") for k, (_, text) in enumerate(long)]
    rows += [
        (100, f"{code}\nThis tool, like all others here, is released under the MIT License. The fonts in it are licensed under CC BY-NC 4.0. Have fun with both."),
        (101, f"{code}\nParts of this were once licensed under the Apache License, Version 1.1, and are no more."),
        (102, f"{rows[0][1]}\n{rows[1][1]}\n{rows[1][1]}"),
    ]
    got = {r.doc_id: [(m.line, m.licence) for m in r.licences] for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: got[k] for k in range(len(long))} == {k: [(1, name)] for k, (name, _) in enumerate(long)}
    assert got[100] == [(151, "CC-BY-NC-4.0"), (151, "MIT")] and got[101] == []
    first, second = (rows[k][1].count("\n") + 1 for k in (0, 1))
    assert got[102] == [(1, long[0][0]), (first + 1, long[1][0]), (first + second + 1, long[1][0])]


def test_shards_are_balanced_gapless_and_keep_copies_together(spark, empty):
    rows = [(k, None if k % 97 == 0 else f"text {k // 3} " + "word " * (k // 3 * 7 % 50)) for k in range(6000)]
    dealt = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 8).collect()
    assert sorted(r.doc_id for r in dealt) == list(range(6000))
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    texts = dict(rows)
    for r in dealt:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        places[texts[r.doc_id] or ""].add(r.shard)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert max(map(len, places.values())) == 1
    assert shard_documents(empty, 8).count() == 0


def test_equal_texts_that_fit_in_a_shard_stay_together(spark):
    def places(copies):
        rows = [(k, "same text" if k < copies else f"text {k}") for k in range(4000)]
        dealt = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4)
        assert dealt.groupBy("shard").count().where("count not between 950 and 1050").isEmpty()
        return dealt.where(F.col("doc_id") < copies).select("shard").distinct().count()

    assert places(700) == places(990) == 1 and places(1500) > 1


def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[700:760] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5020, [None] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").repartition(4)
    found = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 1500, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:10]
        assert len(found[query]) == 10 and all(s == scores[k] for k, s in found[query])
        hits += len({k for k, _ in found[query]} & set(best))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 750
    assert nearest(table.limit(0), table, 10).count() == 0
