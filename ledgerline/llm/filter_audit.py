"""How quality filters interact: what each one removes, in every order of applying them.

A document is described by the set of filters that it fails. Documents are counted by
that set first, on the cluster; what remains is a small table for each part of the
corpus. In an order of filters, a document goes at the least position among the filters
it fails: the minimum, over filters, of a 0-or-infinity failure matrix plus the matrix
of positions. Counts are then added up at those positions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.execution import materialize
from ledgerline.llm.common import text_or_empty

# The corpus filters, by the letter that names them in an order.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer distinct words than half of all words",
    "C": "more than 3% capital letters A to Z",
    "D": "one of the characters #$%&*|",
    "E": "the same text as a document with a smaller id",
}
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CHUNK = 1 << 20


def _word_counts(text: bytes) -> tuple[int, int]:
    """Words and distinct words, read in chunks that end at white space."""
    n, distinct, at = 0, set(), 0
    while at < len(text):
        space = _SPACE.search(text, at + _CHUNK)
        end = space.start() if space else len(text)
        words = text[at:end].split()
        n += len(words)
        distinct.update(words)
        at = end
    return n, len(distinct)


def _flags(text: bytes, code_points: int) -> tuple[bool, bool, bool, bool]:
    n, distinct = _word_counts(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        n < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n,
        100 * capitals > MAX_CAPITAL_PERCENT * code_points,
        len(text.translate(None, _SYMBOLS)) < len(text),
    )


def flag_documents(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which filters each document fails: the id, part and a boolean for each of FILTERS.

    A null text is an empty one and a null part an empty name. Of equal texts the one with
    the smallest id passes E, with all rows that repeat it; null ids count as the largest.
    Texts are compared by a 128-bit cryptographic digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, digests = [], []
            for text, code_points in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                text = text.as_py()
                flags.append(_flags(text, code_points))
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
            columns = np.array(flags, np.bool_).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(c) for c in columns], pa.array(digests, pa.binary())],
                ["id", "part", "A", "B", "C", "D", "digest"],
            )

    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(part_col).alias("part"), text.cast("binary").alias("text"),
        F.char_length(text).alias("code_points"),
    )
    marks = "A boolean, B boolean, C boolean, D boolean"
    read_once = materialize(rows.mapInArrow(read, f"id long, part string, {marks}, digest binary"), "flagged")
    # Copies are combined in each task before they move, and the rows that pass are found by
    # digest and id, so a text with very many copies burdens no single task.
    first = read_once.groupBy(F.col("digest").alias("first_digest")).agg(F.min("id").alias("first_id"))
    same = (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id"))
    return read_once.join(first, same, "left").select(
        F.col("id").alias(id_col), "part", "A", "B", "C", "D", F.col("first_digest").isNull().alias("E")
    )


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each
    failure set; sets are numbered by bits, and the empty one stays to the end."""
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    fails = (np.arange(1 << n_filters)[:, None] >> np.arange(n_filters)) & 1
    spared = np.where(fails, 0, n_filters)
    steps = np.full((len(orders), len(fails)), n_filters)
    for f in range(n_filters):
        np.minimum(steps, positions[:, f, None] + spared[None, :, f], out=steps)
    return orders, steps


def interactions(counts: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """Every order and step for one part. ``counts``: failed (bits), n, good and toxic documents."""
    k = len(filters)
    orders, steps = removal_steps(k)
    weights = np.zeros((3, 1 << k), np.int64)
    for row, column in zip(weights, ("n", "good", "toxic"), strict=True):
        np.add.at(row, counts["failed"].to_numpy(), counts[column].to_numpy())
    lost = np.zeros((3, len(orders), k + 1), np.int64)
    at = np.arange(len(orders))[:, None]
    for total, weight in zip(lost, weights, strict=True):
        np.add.at(total, (at, steps), weight[None, :])
    removed, good, toxic = lost[:, :, :k]
    fails = ((np.arange(1 << k)[:, None] >> np.arange(k)) & 1) * weights[0][:, None]
    by_filter = np.zeros(k, np.int64)
    np.add.at(by_filter, orders, removed)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], k),
        "step": np.tile(np.arange(1, k + 1), len(orders)),
        "kept": (weights[0].sum() - np.cumsum(removed, axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails.sum(axis=0)[orders] - removed).ravel(),
        "unique_fails": weights[0][1 << orders].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": by_filter[orders].ravel(),
    })


def audit_filters(flagged: DataFrame, filters: Sequence[str], part_col: str = "part", good_col: str = "good", toxic_col: str = "toxic") -> DataFrame:
    """What each filter removes from each part of a corpus, for every order of the filters.

    ``flagged``: one row per document, with a boolean column for each filter (true: fails;
    null counts as false), the part, and whether the document is good and toxic. Filters are
    named by single letters; with k of them there are k! orders, so k should be small.

    One row per part, filter_order and step (from 1), with numbers of documents: kept after
    the step, removed by it, redundant (failing its filter but gone before), unique_fails
    (failing only its filter), good_lost and toxic_lost (removed by it), and shapley: removed
    by the step's filter, over all orders. Parts are the values that occur.
    """
    k = len(filters)
    failed = sum(F.when(F.col(f), F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters))
    counts = flagged.groupBy(F.col(part_col).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good_col).alias("good"), F.count_if(toxic_col).alias("toxic")
    )

    def one_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = interactions(rows, filters)
        table.insert(0, "part", key[0])
        return table

    measures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    assert k <= 8, "too many orders"
    return counts.groupBy("part").applyInPandas(one_part, f"part string, filter_order string, step int, {measures}")
