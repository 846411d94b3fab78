"""Benchmark decontamination: find word windows of test items in documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.execution import materialize
from ledgerline.llm.common import text_key, text_or_empty

# Everything but ASCII digits, ASCII letters and characters beyond ASCII parts words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Test windows are broadcast in blocks of about this many bytes.
BLOCK_BYTES = 32 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z alone. Texts of plain ASCII take the faster general function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), GAPS), "")


def item_windows(items: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of the test items, each filed under its longest word.

    Returns anchor (that word), place (its index in the window), size (words in
    the window), phrase (the window as text) and items (the items that hold it).
    An item of fewer than ``width`` words is one window; one without words has none.
    """
    words = items.select(F.col(id_col).alias("_item"), words_of(text_or_empty(text_col)).alias("_words")).filter(
        F.size("_words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - width + 1))
    windows = words.select("_item", "_words", F.explode(starts).alias("_at")).select(
        "_item", F.slice("_words", F.col("_at"), F.lit(width)).alias("_w")
    )
    longest = F.array_max(
        F.transform("_w", lambda w, i: F.struct(F.octet_length(w).alias("n"), (-i).alias("i"), w.alias("w")))
    )
    return (
        windows.withColumn("_a", longest)
        .groupBy(
            F.col("_a.w").alias("anchor"),
            (-F.col("_a.i")).alias("place"),
            F.size("_w").alias("size"),
            F.array_join("_w", " ").alias("phrase"),
        )
        .agg(F.collect_set("_item").alias("items"))
    )


def window_blocks(windows: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The windows in as many parts as keep each within about ``block_bytes``; one if they all fit."""
    stored = materialize(windows, "test-windows")
    size = F.octet_length("anchor") + F.octet_length("phrase") + F.aggregate(
        "items", F.lit(64), lambda total, item: total + 16 + F.octet_length(item.cast("string"))
    )
    blocks = -(-(stored.agg(F.sum(size)).first()[0] or 0) // block_bytes)
    if blocks <= 1:
        return [stored]
    return [stored.filter(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == b) for b in range(blocks)]


def contaminated_texts(
    docs: DataFrame, items: DataFrame, width: int = 10, text_col: str = "text", item_id: str = "item_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per distinct text that holds a test window: _key, hit words and item ids.

    Each document word is looked up among the anchors of the broadcast windows;
    only where one matches is the window around it compared in full. Documents are
    scanned once for each block of windows, so word lists are never shuffled. Most
    test sets are one block.
    """
    scanned = docs.select(text_or_empty(text_col).alias("_text")).select(
        text_key(F.col("_text")).alias("_key"), words_of(F.col("_text")).alias("_words")
    )
    placed = scanned.select("_key", "_words", F.posexplode("_words").alias("_at", "_word"))
    start = F.col("_at") - F.col("place")
    here = F.when(start >= 0, F.array_join(F.slice("_words", start + 1, F.col("size")), " "))
    matches = (F.col("_word") == F.col("anchor")) & (here == F.col("phrase"))
    hits = reduce(DataFrame.unionByName, [
        placed.join(F.broadcast(block), matches).select("_key", start.alias("_start"), "size", "items")
        for block in window_blocks(item_windows(items, width, item_id), block_bytes)
    ])
    positions = hits.select("_key", "items", F.explode(F.expr("sequence(_start, _start + size - 1)")).alias("_pos"))
    return positions.groupBy("_key").agg(
        F.size(F.collect_set("_pos")).cast("bigint").alias("_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("_items"),
    )


def mark_contaminated(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id") -> DataFrame:
    """One row per document: n_words, n_hit, n_items, item_ids and contaminated.

    A word is hit when it lies in any occurrence of ``width`` consecutive words of
    a test item (or of a whole shorter item). Null and empty texts have no words and
    are clean. Repeated rows each get a row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), text_or_empty("text").alias("_text")).select(
        id_col, text_key(F.col("_text")).alias("_key"), F.size(words_of(F.col("_text"))).cast("bigint").alias("n_words")
    )
    found = contaminated_texts(docs, items, width)
    return rows.join(found, "_key", "left").select(
        id_col,
        "n_words",
        F.coalesce("_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.when(F.col("_hit").isNull(), 0).otherwise(F.size("_items")).cast("bigint").alias("n_items"),
        F.coalesce(
            F.array_sort(F.transform("_items", lambda i: i.cast("string"))), F.array().cast("array<string>")
        ).alias("item_ids"),
        F.col("_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no window of a test item, with all columns unchanged."""
    found = contaminated_texts(docs, items, width).select(F.col("_key").alias("_found"))
    rows = docs.select(F.struct("*").alias("_row"), text_key(text_or_empty("text")).alias("_key"))
    return rows.join(found, F.col("_key") == F.col("_found"), "left_anti").select("_row.*")
