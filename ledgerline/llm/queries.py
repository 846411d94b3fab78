"""Ready-made corpus jobs: functions of (spark, folder of tables).

The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet
tables. Each job applies one operator to a whole table and returns one row per
document, piece or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat,
    decontaminate,
    exact_dedup,
    fill_middle,
    filter_audit,
    licences,
    maxent,
    packing,
    page_text,
    personal_data,
    shards,
    shingle_join,
    toxicity,
)
from ledgerline.llm.common import ship_package

SHARDS = 8
SEQUENCE_TOKENS = 2048
BENCHMARK_WINDOW = 10
# Labelled documents from which the toxicity classifier learns, at most.
LABELLED_DOCUMENTS = 5_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from 0 for each id; null ids share one."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(folds))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shards of near-equal bytes with equal texts together, and each document's place."""
    placed = shards.shard_documents(table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, learned from six sevenths of them."""
    ship_package(spark)
    return maxent.score_documents(table(spark, root, "documents"), fold("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return pack(spark, table(spark, root, "documents"))


def pack(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack any table of documents; the tokenizer's folder is named by TOKENIZER_DIR."""
    ship_package(spark)
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    counts = [_of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("bigint")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which words of each document repeat passages of benchmark items."""
    found = decontaminate.mark_contaminated(
        table(spark, root, "documents"), table(spark, root, "benchmark"), BENCHMARK_WINDOW
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or quotes, and the sentences that show it."""
    found = licences.scan_licences(table(spark, root, "documents"))
    return found.select(
        "doc_id",
        F.size("sentences").cast("bigint").alias("n_sentences"),
        F.array_join("sentences", ",").alias("sentences"),
        F.array_join("licences", ",").alias("licences"),
    )


def toxicity_scored(spark: SparkSession, docs: DataFrame, root: str, out: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``out``, the probability of being toxic, learned from four fifths of the labelled documents."""
    ship_package(spark)
    labels = table(spark, root, "labels").filter(fold("doc_id", 5) != 0)
    known = toxicity.labelled_sample(table(spark, root, "documents"), labels, LABELLED_DOCUMENTS)
    return toxicity.score_texts(docs, toxicity.fit_detector(known), out=out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return toxicity_scored(spark, docs, root).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    ship_package(spark)
    return page_text.extract_pages(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    ship_package(spark)
    return shingle_join.near_copy_components(table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal without white space, and the one that stays."""
    return exact_dedup.mark_copies(table(spark, root, "documents"))


def chat_fingerprints(events: DataFrame) -> DataFrame:
    """What each conversation of an event log says, read back from its formatted transcript."""
    ship_package(events.sparkSession)
    return chat.fingerprint_chats(chat.format_chats(events))


def fill_in_middle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Half of the documents with their middle moved to the end; digests of the new and the restored texts."""
    ship_package(spark)
    made = fill_middle.fill_in_middle(table(spark, root, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of applying them."""
    ship_package(spark)
    flagged = filter_audit.flag_documents(table(spark, root, "documents"))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_filters(flagged.join(labels, "doc_id", "left"), list(filter_audit.FILTERS))


# States exact_copies over the view documents.
EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS body
    FROM documents
), w AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY body ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM w
"""
