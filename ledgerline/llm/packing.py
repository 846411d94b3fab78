"""Best-fit packing of tokenised documents into training sequences.

Pieces and the gaps of open sequences are matched in bulk-synchronous rounds. In
each round both are ranked by size; a sweep from the largest size down gives every
piece the smallest gap that still holds it; pieces of one size take the gaps of one
width by rank; then the gaps shrink. What finds no gap opens new sequences.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.execution import materialize

# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
RANK_CELLS = 16
PIECE = "doc long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids of space-led words, as little-endian 32-bit integers.

    Byte-level BPE with this split pattern never joins characters across a single
    space before a word, so a text's ids are those of its words in a row. Texts
    with other white space after a space are encoded whole.
    """

    def __init__(self, folder: str):
        import re

        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {_b64(a): int(b) for a, b in map(bytes.split, f)}
        pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
        special = {"<|endoftext|>": len(ranks)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.uneven = re.compile(r" (?:\s|$)").search

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self.encoding.encode_ordinary(word)).tobytes()
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if self.uneven(text) or "<|endoftext|>" in text:
            return self.whole(text)
        first, *rest = text.split(" ")
        return (self.whole(first) if first else b"") + b"".join([self[" " + w] for w in rest])


def _b64(text: bytes) -> bytes:
    import base64

    return base64.b64decode(text)


_words: dict[str, WordIds] = {}


def cut_pieces(docs: DataFrame, tokenizer_dir: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise each document, end it with id 0, and cut it where it is longer than ``size``.

    Later pieces are full; only the first may be shorter. Columns: those of PIECE.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words.get(tokenizer_dir) or _words.setdefault(tokenizer_dir, WordIds(tokenizer_dir))
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + b"\0\0\0\0"
                n = len(ids) // 4
                start, end, k = 0, n % size or size, 0
                while start < n:
                    rows.append((doc, k, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end, k = end, end + size, k + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], schema.names
            )

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(["doc", "piece", "start", "length", "ids_crc32"], kinds, strict=True)))
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string")).mapInArrow(cut, PIECE)


def _ranked(df: DataFrame, by: str, row: str) -> DataFrame:
    """Number the rows of each ``by`` value from 0, without gaps (as ``rank``).

    A value is split into cells, so a size that many pieces have is spread. The
    offsets are as many as values and cells: bounded by the sequence length.
    """
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(row), F.lit(RANK_CELLS)))
    before = Window.partitionBy(by).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy(by, "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        by, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy(by, "_cell").orderBy(row)) - 1
    return (
        celled.withColumn("rank", within)
        .join(F.broadcast(offsets), [by, "_cell"])
        .withColumn("rank", F.col("rank") + F.col("_offset"))
        .drop("_cell", "_offset")
    )


Range = tuple[int, int]  # first rank, rank after the last


def sweep(pieces: dict[int, Range], gaps: dict[int, Range]) -> list[tuple[int, int, int, int, int]]:
    """Give each piece the smallest gap that holds it; a gap takes one piece.

    Both are given as ranges of ranks per size. From the largest size down, gaps wide
    enough wait on a stack with the narrowest on top. Returns runs: length, first piece
    rank, free, first gap rank, count.
    """
    waiting: list[list[int]] = []  # free, next rank, rank after the last
    runs, widths, at = [], sorted(gaps, reverse=True), 0
    for length in sorted(pieces, reverse=True):
        while at < len(widths) and widths[at] >= length:
            waiting.append([widths[at], *gaps[widths[at]]])
            at += 1
        rank, end = pieces[length]
        while rank < end and waiting:
            free, gap, last = top = waiting[-1]
            n = min(end - rank, last - gap)
            runs.append((length, rank, free, gap, n))
            rank, top[1] = rank + n, gap + n
            if top[1] == last:
                waiting.pop()
    return runs


def _open(pieces: dict[int, Range], size: int) -> list[tuple[int, int, int, int, int]]:
    """Runs that open sequences, with the largest pieces: one for each piece over half a
    sequence, and as many as the tokens fill."""
    wanted, runs = -(-sum(s * (b - a) for s, (a, b) in pieces.items()) // size), []
    for length in sorted(pieces, reverse=True):
        first, end = pieces[length]
        n = end - first if 2 * length > size else min(end - first, wanted)
        if n > 0:
            runs.append((length, first, size, -1, n))
            wanted -= n
    return runs


def _advance(
    runs: list[tuple[int, int, int, int, int]], pieces: dict[int, Range], gaps: dict[int, Range]
) -> tuple[list[tuple[int, ...]], dict[int, Range], dict[int, Range]]:
    """The runs with the ranks of the shrunk gaps, which follow those already there, and the ranges left."""
    starts, ends, moves = {f: a for f, (a, _) in gaps.items()}, {f: b for f, (_, b) in gaps.items()}, []
    pieces = dict(pieces)
    for length, first, free, gap, n in runs:
        rest = free - length
        moves.append((length, first, first + n, free, gap, rest, ends.get(rest, 0)))
        ends[rest] = ends.get(rest, 0) + n
        pieces[length] = (first + n, pieces[length][1])
        if gap >= 0:
            starts[free] = gap + n
    left = {f: (starts.get(f, 0), b) for f, b in ends.items() if f > 0 and b > starts.get(f, 0)}
    return moves, {s: r for s, r in pieces.items() if r[0] < r[1]}, left


MOVES = "length long, first long, last long, free long, gap_first long, rest long, rest_first long"


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Place pieces (item, length) into sequences of ``size``: item, sequence_id, offset.

    ``pieces`` is a stored table with unique item ids and lengths from 1 to ``size``.
    Every round joins the waiting pieces with the gaps by rank and writes both anew.
    The driver keeps the ranges of ranks per size, at most ``size`` of each. A round
    places the largest waiting piece at least, so the loop ends.
    """
    spark = pieces.sparkSession
    waiting = materialize(_ranked(pieces.select("item", "length"), "length", "item"), "ranked")
    pending = {int(r[0]): (0, int(r[1])) for r in waiting.groupBy("length").count().collect()}
    gaps = spark.createDataFrame([], "sequence_id long, width long, place long")
    free: dict[int, Range] = {}
    out = spark.createDataFrame([], "item long, sequence_id long, offset long")
    while pending:
        runs = sweep(pending, free) or _open(pending, size)
        moves, pending, free = _advance(runs, pending, free)
        table = F.broadcast(spark.createDataFrame(moves, MOVES).withColumnRenamed("length", "run_length"))
        along = F.col("rank") - F.col("first")
        asked = waiting.join(
            table, (F.col("length") == F.col("run_length")) & (along >= 0) & (F.col("rank") < F.col("last")), "left"
        ).select(
            "item", "length", "rank", "free", "rest",
            F.when(F.col("gap_first") >= 0, F.col("gap_first") + along).alias("gap"),
            (F.col("rest_first") + along).alias("rest_place"),
        )
        # Pieces that wait or open a sequence get keys of their own, so they spread over the tasks.
        keys = [F.coalesce("free", F.lit(0)) == F.col("width"), F.coalesce("gap", -1 - F.col("item")) == F.col("place")]
        step = materialize(
            asked.join(gaps, keys, "full").select(
                "item", "length", "rank", "free",
                # A new sequence has the number of the piece that opens it.
                F.coalesce("sequence_id", F.when(F.col("free").isNotNull(), F.col("item"))).alias("sequence_id"),
                F.coalesce("rest", "width").alias("width"),
                F.coalesce("rest_place", "place").alias("place"),
            ),
            "round",
        )
        placed = step.filter("free is not null")
        out = out.unionByName(placed.select("item", "sequence_id", (F.lit(size) - F.col("free")).alias("offset")))
        waiting = step.filter("sequence_id is null").select("item", "length", "rank")
        gaps = step.filter("sequence_id is not null and width > 0").select("sequence_id", "width", "place")
    return out


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``size`` tokens as best fit finds.

    One row per piece: the id, piece, start, length, ids_crc32, sequence_id and offset.
    Every document ends with id 0, so a null or empty text is one token. Only longer
    documents are cut. Repeated rows are packed each; other columns are ignored.
    """
    pieces = materialize(
        cut_pieces(docs, tokenizer_dir, size, id_col, text_col).withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    places = pack(pieces.select("item", "length"), size)
    return pieces.join(places, "item").select(
        F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
