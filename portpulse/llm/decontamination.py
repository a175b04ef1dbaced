"""Finding and removing benchmark text in training documents.

Every run of ``width`` consecutive words of a benchmark item is a window; an
item of fewer words is one window. Window hashes form a small broadcast hash
set that every document's windows are looked up in; hits are then verified
word by word. All steps are DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.binding import bound

WIDTH = 10
#: Windows that take more bytes than this are joined by shuffling, not broadcast.
BROADCAST_BYTES = 1 << 27

#: ASCII characters between words; the NUL character is one too.
BETWEEN = "".join(chr(c) for c in range(1, 128) if not chr(c).isalnum())
#: Words and what lies between them, in a text as it is.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: runs of ASCII letters, digits and non-ASCII characters."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN, string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(F.replace(plain, F.lit("\0"), F.lit(" ")), " "), "")


def _runs(text: Column, length: int) -> Column:
    """The number of words, then one hash per run of ``length`` words, in order."""

    def runs(words: Column) -> Column:
        count = F.size(words) - length + 1
        hashes = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, length)))
        total = F.array(F.size(words).cast("long"))
        return F.when(count > 0, F.concat(total, hashes)).otherwise(total)

    return bound(_words(text), runs)


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``hash, length, window, source, items``: each distinct window and the items
    holding it. ``source`` is the same for windows that the same items hold."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.slice(words, i, width))

    windows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(bound(_words(F.col("text")), runs)).alias("window"))
    windows = windows.where(F.size("window") > 0).groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    source = F.md5(F.to_json(F.struct("items")).cast("binary"))
    return windows.select(F.xxhash64("window").alias("hash"), F.size("window").alias("length"), "window", source.alias("source"), "items")


def _with_findings(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """The documents and, as ``__found``, the benchmark text found in each."""
    windows = benchmark_windows(benchmark, width).cache()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    size = F.octet_length(F.array_join("window", "")) + F.octet_length(F.array_join("items", "")) + 16 * (F.size("window") + F.size("items"))
    small = (windows.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES
    hits = None
    for length in sorted({*lengths, width}, reverse=True):
        runs = docs.select(F.col("doc_id").alias("__doc"), F.posexplode(_runs(F.col("text"), length)).alias("at", "run"))
        table = windows.where(F.col("length") == length)
        met = runs.join(F.broadcast(table) if small else table, (F.col("at") > 0) & (F.col("run") == F.col("hash")), "left")
        # Position 0 holds the word count; one pass, the longest, reports it.
        met = met.where(F.col("window").isNotNull() | ((F.col("at") == 0) & F.lit(length == width)))
        hits = met if hits is None else hits.unionByName(met)
    is_hit = F.col("at") > 0
    # A document meets a list of items once, however many of its windows they hold.
    per_doc = hits.groupBy("__doc").agg(
        F.max(F.when(F.col("at") == 0, F.col("run"))).alias("__n_words"),
        F.collect_list(F.when(is_hit, F.struct((F.col("at") - 1).alias("at"), "window", "source"))).alias("__met"),
        F.collect_set(F.when(is_hit, F.struct("source", "items"))).alias("__sources"),
    )

    def found(words: Column) -> Column:
        return bound(F.filter("__met", lambda m: F.slice(words, m.at + 1, F.size(m.window)) == m.window), verified)

    def verified(met: Column) -> Column:
        lists = F.filter("__sources", lambda s: F.array_contains(F.transform(met, lambda m: m.source), s.source))
        return F.struct(
            F.col("__n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(met, lambda m: F.sequence(m.at, m.at + F.size(m.window) - 1))))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(lists, lambda s: s["items"])))).alias("items"),
        )

    nothing = F.struct(F.col("__n_words").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    return (
        docs.join(per_doc, F.col("doc_id") == F.col("__doc"))
        .withColumn("__found", F.when(F.size("__met") > 0, bound(_words(F.col("text")), found)).otherwise(nothing))
        .select(*docs.columns, "__found")
    )


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents with the benchmark text found in each.

    Keeps ``docs``' columns and adds ``found`` (an older column of that name is
    replaced): ``n_words``, ``hits`` (0-based positions of the words inside any
    occurrence of a window, ascending) and ``items`` (ids of the items with an
    occurring window, sorted as strings). A null or wordless text has no words and
    no hits; items without an id cause hits but are not listed; an empty benchmark
    finds nothing.
    """
    return _with_findings(docs.drop("found"), benchmark, width).withColumnRenamed("__found", "found")


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return _with_findings(docs, benchmark, width).where(F.size("__found.hits") == 0).drop("__found")


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """All documents, each hit word cut from its text with the characters
    between it and the word before."""
    pieces = F.regexp_extract_all("text", F.lit(f"{GAP}*{CASED_WORD}"), F.lit(0))
    tail = F.regexp_extract("text", f"{GAP}*$", 0)
    kept = bound(F.col("__found.hits"), lambda hits: F.filter(pieces, lambda _, i: ~F.array_contains(hits, i)))
    found = _with_findings(docs, benchmark, width)
    cut = F.when(F.size("__found.hits") > 0, F.concat(F.array_join(kept, ""), tail)).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(*docs.columns)
