"""Finding and removing benchmark passages in training text.

The words of each benchmark item form windows of ten consecutive words. Their
hashes are a small set that goes to every task as a bit array (a Bloom filter);
every word window of every document is looked up in it, inside the document's row.
What the array may hold, with its words, is then verified word for word against the
windows, so that only such windows are shuffled and never a text. All steps are
DataFrame expressions.

Defined results: a null text has no words, in a document as in an item; an item
of fewer than ten words is one window, an item without words has none; repeated
items count once per id, items without an id are no items; a repeated document
gets its own row; an empty benchmark marks nothing; other columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_documents, read_table
from ratewise.session import JobTables

WINDOW = 10
# Bits per benchmark window, and how many of them a window sets: of a million other
# windows about fifteen pass.
BITS_PER_WINDOW, PROBES = 64, 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """Words as they stand in the text: digits, letters and all non-ASCII."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _lowered(words: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(words, UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """item_id, size (words) and words (joined by a space) of every window."""
    words = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("w"))
    size = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    return (
        words.where(F.size("w") > 0)
        .select("item_id", size.alias("size"), "w", F.explode(starts).alias("start"))
        .select("item_id", "size", _lowered(F.array_join(F.slice("w", F.col("start"), F.col("size")), " ")).alias("words"))
        .distinct()
    )


def _folded(text: Column | str) -> Column:
    """Text as it is hashed. Full lower-casing is quicker than A to Z alone, and
    equal windows stay equal; what it adds falls away when hits are verified. A
    sigma's lower case depends on what follows the word, so both forms are one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _slot(window_hash: Column, probe: Column | int, bits: int) -> Column:
    """One of the bits that stand for a hash, in an array of ``bits`` (a power of two)."""
    first, step = window_hash.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(window_hash, 32)
    return (first + probe * step.bitwiseOR(F.lit(1))).bitwiseAND(F.lit(bits - 1))


def window_filter(windows: DataFrame) -> tuple[list[int], Callable[[Column], Column]]:
    """Sizes of the benchmark's windows, and a test whether a hash may be one of theirs.

    What comes to the driver is in proportion to the benchmark.
    """
    hashed = windows.select("size", F.xxhash64(F.split(_folded("words"), " ")).alias("window_hash"))
    counts = hashed.groupBy("size").count().collect()
    bits = 1 << (max(1, sum(r["count"] for r in counts)) * BITS_PER_WINDOW - 1).bit_length()
    slots = hashed.select(F.explode(F.array(*[_slot(F.col("window_hash"), i, bits) for i in range(PROBES)])).alias("slot"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    filled = [0] * (bits // 64)
    for row in slots.groupBy(F.floor(F.col("slot") / 64).alias("place")).agg(F.bit_or(one).alias("bits")).collect():
        filled[row.place] = row.bits
    # Parsed once, when the plan is made.
    array = F.from_json(F.lit(json.dumps(filled)), "array<long>")

    def may_hold(window_hash: Column) -> Column:
        found = F.lit(True)
        for i in range(PROBES):
            slot = _slot(window_hash, i, bits)
            found = found & (F.getbit(F.get(array, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1)
        return found

    return sorted(r["size"] for r in counts), may_hold


def scan_documents(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_words and the windows of each row of ``documents`` that may
    be among ``windows``: structs of start, size and words."""
    sizes, may_hold = window_filter(windows)

    def candidates(size: int) -> Column:
        starts = F.when(F.size("w") >= size, F.sequence(F.lit(1), F.size("w") - size + 1)).otherwise(F.array().cast("array<int>"))
        found = F.filter(starts, lambda i: may_hold(F.xxhash64(F.slice("w", i, size))))
        return F.transform(found, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))

    none = F.array().cast("array<struct<start:int,size:int>>")
    scanned = documents.select("doc_id", "text", words_of(_folded("text")).alias("w")).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size("w").cast("long").alias("n_words"),
        F.concat(none, *[candidates(size) for size in sizes]).alias("places"),
        "text",
    )
    # Read again as they stand, but for A to Z; only where something was found.
    exact = F.when(F.size("places") > 0, words_of(_lowered(F.col("text"))))
    with_words = F.transform(
        "places", lambda p: F.struct(p.start.alias("start"), p.size.alias("size"), F.array_join(F.slice("exact", p.start, p.size), " ").alias("words"))
    )
    return scanned.withColumn("exact", exact).select("doc_id", "text_hash", "n_words", with_words.alias("places"))


def verify_windows(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """Hits of ``windows`` among the candidates of ``scan_documents``.

    Returns one row per document with hits: doc_id, text_hash, hit_words (the
    ascending numbers of its words that are hit) and item_ids.
    """
    found = scanned.where(F.size("places") > 0).select("doc_id", "text_hash", F.inline("places")).join(windows, ["size", "words"])
    hit_words = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)))
    return found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(hit_words)).alias("hit_words"), F.collect_set("item_id").alias("item_ids")
    )


def find_windows(documents: DataFrame, windows: DataFrame, tables: JobTables) -> DataFrame:
    """Verified hits of ``windows`` in ``documents`` (doc_id, text), as
    ``verify_windows`` returns them."""
    windows = tables.write(windows, "windows")
    return verify_windows(tables.write(scan_documents(documents, windows), "scanned"), windows)


def remove_hit_words(text: Column, hit_words: Column) -> Column:
    """The text without its hit words and what stands between them and the next word."""
    pieces = F.regexp_extract_all(text, F.lit(WORD + GAP), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), hit_words)
    return F.concat(
        F.regexp_extract(text, f"^{GAP}", 0), F.array_join(F.transform(kept, lambda i: F.element_at(pieces, i)), "")
    )


def remove_hits(documents: DataFrame, hits: DataFrame, whole_documents: bool = True) -> DataFrame:
    """``documents`` without the ``hits`` of ``find_windows``.

    Drops every document with a hit, or with ``whole_documents=False`` cuts only
    the hit words.
    """
    documents, columns, hits = documents.alias("own"), documents.columns, hits.alias("hit")
    same = F.expr("own.doc_id = hit.doc_id and xxhash64(own.text) = hit.text_hash")
    if whole_documents:
        return documents.join(hits, same, "left_anti")
    text = F.when(F.col("hit.hit_words").isNull(), F.col("own.text")).otherwise(
        remove_hit_words(F.col("own.text"), F.col("hit.hit_words"))
    )
    return documents.join(hits, same, "left").select(
        *[text.alias("text") if c == "text" else F.col(f"own.`{c}`") for c in columns]
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in whose."""
    documents = read_documents(spark, base_dir)
    benchmark = read_table(spark, base_dir, "benchmark", "item_id", "text")
    with JobTables(spark, "benchmark-overlap") as tables:
        windows = tables.write(benchmark_windows(benchmark), "windows")
        scanned = tables.write(scan_documents(documents, windows), "scanned")
        hits = tables.write(verify_windows(scanned, windows), "hits")
        names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
        return tables.result(
            scanned.drop("places").join(hits, ["doc_id", "text_hash"], "left").select(
                "doc_id",
                "n_words",
                F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
                F.col("hit_words").isNotNull().alias("contaminated"),
            )
        )
