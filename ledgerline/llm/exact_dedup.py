"""Exact copies: documents whose texts are equal without white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.execution import materialize
from ledgerline.llm.common import text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _keyed(docs: DataFrame, id_col: str, text_col: str, keep_row: bool = False) -> DataFrame:
    rows = [F.struct("*").alias("_row")] if keep_row else []
    body = docs.select(
        *rows, F.col(id_col).alias("_id"), text_or_empty(text_col).alias("_text")
    ).withColumn("_content", F.regexp_replace("_text", WHITE_SPACE, ""))
    return body.select(
        *[c for c in ("_row",) if keep_row],
        "_id",
        "_content",
        F.char_length("_text").alias("_length"),
        F.sha2("_content", 256).alias("_digest"),
        F.xxhash64("_content").alias("_second"),
    )


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """One row per distinct content: its digest, its size, and the row that stays.

    Copies are merged three times, and each time rows are only merged when the
    digest and the full content agree: within each task, within salted digest
    groups, and over the winners of the salts. A content that fills a third of
    the table therefore arrives as at most one row per task and salt.
    """
    keyed = _keyed(docs, id_col, text_col).withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    best = F.min(F.struct((-F.col("_length")).alias("l"), F.col("_id").isNull().alias("n"), F.col("_id").alias("i")))
    salted = keyed.groupBy("_digest", "_salt", "_second", "_content").agg(
        best.alias("_best"), F.count(F.lit(1)).alias("_size")
    )
    merged = salted.groupBy("_digest", "_second", "_content").agg(
        F.min("_best").alias("_best"), F.sum("_size").alias("_size")
    )
    return merged.select(
        "_digest", "_second", F.col("_best.i").alias("_keep"), (-F.col("_best.l")).alias("_keep_length"), "_size"
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which row of its group of copies stays.

    Returns the id, keep_id, group_size, kept and text_sha256. Of equal texts the
    one with the most characters stays, then the smallest id; a null id comes
    last. Null and empty texts, and texts of white space alone, are copies of
    each other. Of rows repeated with the same id and length, one is kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    groups = copy_groups(docs, id_col, text_col)
    rows = _keyed(docs, id_col, text_col).drop("_content")
    decided = materialize(
        rows.join(groups, ["_digest", "_second"]).select(
            F.col("_id").alias(id_col),
            F.col("_keep").alias("keep_id"),
            F.col("_size").alias("group_size"),
            (F.col("_id").eqNullSafe(F.col("_keep")) & (F.col("_length") == F.col("_keep_length"))).alias("kept"),
            F.col("_digest").alias("text_sha256"),
        ),
        "copies",
    )
    # Only rows that repeat the winner's id can tie; they are few unless ids repeat.
    first = F.row_number().over(Window.partitionBy("text_sha256", id_col).orderBy("group_size")) == 1
    return decided.filter(~F.col("kept")).unionByName(decided.filter("kept").withColumn("kept", first))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies: one whole row of each group stays,
    chosen as in ``mark_copies``, with all its columns unchanged."""
    groups = copy_groups(docs, id_col, text_col).withColumnRenamed("_size", "_n")
    rows = _keyed(docs, id_col, text_col, keep_row=True).drop("_content")
    same = (
        (rows["_digest"] == groups["_digest"])
        & (rows["_second"] == groups["_second"])
        & (rows["_length"] == groups["_keep_length"])
        & rows["_id"].eqNullSafe(groups["_keep"])
    )
    kept = rows.join(groups, same).select("_row", rows["_digest"], rows["_second"])
    return kept.dropDuplicates(["_digest", "_second"]).select("_row.*")
