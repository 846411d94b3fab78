"""Near copies: a similarity join on word shingles by grouped prefixes.

Two documents link when the Jaccard similarity of their distinct five-word shingles
reaches the threshold. The shingles of a set are put in one global order, rare ones
first; two similar sets share a shingle among their first few, the prefix. The join

1. keeps one of several equal sets,
2. collapses sets of equal size and prefix into groups,
3. links each group, and each member, to the first of those it shares a prefix shingle
   or a group with, where the full sets confirm it, and finds the components,
4. compares what still lies apart at a prefix shingle: each set with a few others first,
   then, where these don't link, with all; pairs must pass the bounds on size and position
   and have close sketches before their full sets are compared.

Copies by the thousand thus cost links to a few of them instead of all pairs, and no
link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.execution import lookup_side, materialize
from ledgerline.llm.common import summed_arrays, text_key, text_or_empty
from ledgerline.llm.components import connected_components

WIDTH = 5
REMEMBERED_WORDS = 250_000
# Counters for how common shingles are. Their number is fixed: they tell shingles with a
# notable share of the corpus from the rest at any size, and only the order depends on them.
COUNTERS = 1 << 20
FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_SKETCHES = 100_000
SCREEN_BITS = 1 << 26
PART_ROWS = 1000
FIRST_PARTNERS, PARTNER_ROUNDS = 4, 2
# For each of 1024 parts of the hash range, whether a set has an odd number of shingles there.
# Two sets differ by at least as many shingles as their sketches by bits.
PARTS = 1024
SKETCH = [f"bits{k}" for k in range(PARTS // 64)]


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all shingles of a text, in order; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WIDTH, len(h))
    n = len(h) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out += h[k : k + n] * FACTORS[k]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def _frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """For each counter, the level of commonness in the whole table (7 bits)."""

    def count(batches: Iterator[pa.Array]) -> np.ndarray:
        total = np.zeros(COUNTERS, np.int64)
        for texts in batches:
            for start in range(0, len(texts), 512):
                found = [shingles(t.as_py()) for t in texts[start : start + 512]]
                total += np.bincount((np.concatenate(found) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        return total

    total = summed_arrays(docs, count, text_col)
    return np.clip(np.round(4 * np.log2((total + 1) / (total.mean() + 1))) + 16, 0, 127).astype(np.uint8)


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _signatures(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Per document: id, text key, set size, keys of the set and of its group, and the ordered prefix."""
    levels = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text_col))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = levels.value
        for batch in _in_parts(batches):
            sizes, keys, groups, prefixes, sketches = [], [], [], [], []
            for text in batch.column(2):
                found = np.unique(shingles(text.as_py()))
                level = order[found >> np.uint64(44)].astype(np.uint64)
                tokens = (level << np.uint64(56)) | (found >> np.uint64(8))
                p = _prefix_length(len(found), percent) if len(found) else 0
                if p < len(tokens):
                    tokens = np.partition(tokens, p - 1)[:p]
                tokens.sort()
                sizes.append(len(found))
                keys.append(xxhash.xxh3_64_intdigest(found.tobytes()) >> 1)
                groups.append(xxhash.xxh3_64_intdigest(tokens.tobytes(), len(found)) >> 1)
                prefixes.append(tokens.astype(np.int64))
                odd = np.bincount((found & np.uint64(PARTS - 1)).astype(np.int64), minlength=PARTS) & 1
                sketches.append(np.packbits(odd.astype(np.bool_)))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *prefixes]))
            bits = np.array(sketches, np.uint8).reshape(-1, PARTS // 8).view(np.int64)
            columns = [pa.array(v, pa.int64()) for v in (sizes, keys, groups, *bits.T)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns, lists],
                ["id", "text_key", "n", "set", "group", *SKETCH, "prefix"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_or_empty(text_col)), F.col(text_col))
    sketch = ", ".join(f"{b} long" for b in SKETCH)
    return rows.mapInArrow(sign, f"id long, text_key binary, n long, set long, group long, {sketch}, prefix array<long>")


def _shared_entries(signed: DataFrame) -> DataFrame:
    """The prefix shingles that several groups have: token, group, n, place and the one
    before it in the prefix (0: none).

    A first pass counts bare shingles. Those that occur again are marked in a bit table,
    which screens the second pass, so that few entries move with all their columns. The
    table has a fixed size; where it fills up, more entries move and the rest is the same.
    """
    words = signed.filter("n > 0")
    again = words.select(F.explode("prefix").alias("token")).groupBy("token").count().filter("count > 1").select("token")
    again = materialize(again, "shared-shingles")

    marked = summed_arrays(again.coalesce(4), _screen, "token", np.bitwise_or)
    screen = signed.sparkSession.sparkContext.broadcast(marked)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            tokens = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = np.flatnonzero(_screened(screen.value, tokens))
            before = np.zeros(len(keep), np.int64)
            before[1:] = np.where(row[keep[1:]] == row[keep[:-1]], tokens[keep[:-1]], 0)
            for start in range(0, len(keep), 200_000):
                part = keep[start : start + 200_000]
                group, n = (batch.column(k).to_numpy()[row[part]] for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (tokens[part], group, n, place[part], before[start : start + 200_000])],
                    ["token", "group", "n", "place", "before"],
                )

    return words.select("group", "n", "prefix").mapInArrow(pick, "token long, group long, n long, place long, before long")


def _screen(batches: Iterator[pa.Array]) -> np.ndarray:
    """The bit table in which these shingles are marked. It is never unpacked: every
    Python worker of an executor would hold eight times its size."""
    table = np.zeros(SCREEN_BITS // 8, np.uint8)
    for tokens in batches:
        byte, bit = _screen_place(tokens.to_numpy())
        np.bitwise_or.at(table, byte, bit)
    return table


def _screened(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """For each shingle, whether its place in the table is marked."""
    byte, bit = _screen_place(tokens)
    return (table[byte] & bit) != 0


def _screen_place(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = tokens.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(38)
    return (place >> np.uint64(3)).astype(np.int64), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PART_ROWS``, so that what is made from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def _possible(percent: int, x: str, y: str) -> Column:
    """Whether two sets can be similar when their first common shingle is at these places.

    At most the shorter rest from there on is common. For a later common shingle the bound
    may fail; then the first one has already let the pair through.
    """
    most = F.least(F.col(f"{x}n") - F.col(f"{x}place"), F.col(f"{y}n") - F.col(f"{y}place"))
    return (100 + percent) * most >= percent * (F.col(f"{x}n") + F.col(f"{y}n"))


def _close(percent: int, x: str, y: str) -> Column:
    """Whether the sketches leave room for two sets to be similar."""
    apart = sum(F.bit_count(F.col(f"{x}{b}").bitwiseXOR(F.col(f"{y}{b}"))) for b in SKETCH)
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{x}n") + F.col(f"{y}n"))


def _ends(pairs: DataFrame) -> DataFrame:
    """The distinct sets of some pairs."""
    return pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()


class _Verifier:
    """Compares full sets, read again from the texts of those that are asked for."""

    def __init__(self, docs: DataFrame, sets: DataFrame, text_col: str, percent: int):
        self.texts = docs.select(text_key(text_or_empty(text_col)).alias("text_key"), F.col(text_col).alias("text"))
        self.sets, self.percent = sets, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets reach the threshold.

        Only sets whose sketches are close are read and compared in full.
        """
        percent = self.percent
        pairs = materialize(pairs, "pairs")
        wanted = materialize(self.sets.join(_ends(pairs), "set").select("set", "n", "text_key", *SKETCH), "asked")
        for side in "ab":
            sketches = wanted.select(F.col("set").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("n", *SKETCH)])
            pairs = pairs.join(lookup_side(sketches, MAX_BROADCAST_SKETCHES), side)
        pairs = materialize(pairs.filter(_close(percent, "a_", "b_")).select("a", "b"), "close-pairs")
        wanted = materialize(wanted.join(_ends(pairs), "set").select("set", "text_key"), "compared")

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _in_parts(batches):
                found = [np.unique(shingles(t.as_py())).tobytes() for t in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["set", "shingles"])

        texts = self.texts.join(lookup_side(wanted, MAX_BROADCAST_KEYS), "text_key").select("set", "text")
        full = materialize(texts.dropDuplicates(["set"]).mapInArrow(gather, "set long, shingles binary"), "sets")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for x, y in zip(batch.column(2), batch.column(3), strict=True):
                    x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                    small, large = (x, y) if len(x) <= len(y) else (y, x)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    common = int(np.count_nonzero(large[at] == small))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

        left = full.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
        right = full.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
        return materialize(both.mapInArrow(compare, "a long, b long"), "similar")


def near_copy_components(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: the id, n_shingles and component_id.

    Documents link when 100 * intersection >= ``percent`` * union of their shingle sets;
    component_id is the smallest id that links reach. Texts without words have an empty
    set and no links. Repeated rows each get a row; other columns are ignored.
    """
    signed = materialize(_signatures(docs, id_col, text_col, percent), "signatures")
    # Equal sets: one of them stands for all.
    sets = signed.filter("n > 0").groupBy("set").agg(*[F.min(c).alias(c) for c in ("n", "text_key", "group", *SKETCH)])
    sets = materialize(sets, "distinct-sets")
    verify = _Verifier(docs, sets, text_col, percent)
    # The smallest set of a group leads it.
    leads = materialize(sets.groupBy("group").agg(F.min("set").alias("lead")), "leads")
    members = sets.join(leads, "group").select("set", "group", "lead", "n")
    within = members.filter("set != lead").select(F.col("set").alias("a"), F.col("lead").alias("b"))

    # Each group is linked to the first group of like size that shares a prefix shingle.
    entries = _shared_entries(signed).distinct().withColumn("scale", F.floor(F.log("n") / np.log(100 / percent)))
    index = materialize(entries, "index")
    centres = index.groupBy("token", "scale").agg(F.min(F.struct("group", "n", "place")).alias("c")).select(
        "token", "scale", F.col("c.group").alias("c_group"), F.col("c.n").alias("c_n"), F.col("c.place").alias("c_place")
    )
    stars = index.join(centres, ["token", "scale"]).filter((F.col("group") != F.col("c_group")) & _possible(percent, "", "c_"))
    stars = (
        stars.select("group", "c_group").distinct()
        .join(leads.withColumnRenamed("lead", "a"), "group")
        .join(leads.select(F.col("group").alias("c_group"), F.col("lead").alias("b")), "c_group")
        .select("a", "b")
    )
    tested = materialize(_ordered(stars.unionByName(within)).distinct(), "tested")
    links = verify.links(tested)
    found = connected_components(links)

    # What lies apart: prefix shingles, and groups, whose sets are in several components. A
    # group is listed like a shingle that stands first in all of its sets.
    placed = members.join(found.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "group", "n", F.coalesce("component", "set").alias("component")
    )
    placed = materialize(placed, "placed")
    columns = ["token", "n", "place", "before", "set", "component"]
    entries = index.drop("scale", "n").join(lookup_side(placed, MAX_BROADCAST_KEYS), "group").select(*columns).unionByName(
        placed.select(F.col("group").alias("token"), "n", F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("before"), "set", "component")
    )
    split = entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    apart = materialize(entries.join(split.select("token"), "token"), "apart")

    # A few partners of each set first, all from one component at each shingle: they join
    # most components, and only what is apart even then is compared with all others.
    homes = placed.select("set", "component")
    for turn in range(PARTNER_ROUNDS):
        entries = apart.drop("component", "before").join(lookup_side(homes, MAX_BROADCAST_KEYS), "set")
        place = F.struct(F.xxhash64("component", F.lit(turn)), "component", "set", "n", "place")
        centre = entries.groupBy("token").agg(F.min(place).alias("c")).select(
            "token", *[F.col(f"c.{c}").alias(f"c_{c}") for c in ("component", "set", "n", "place")]
        )
        met = entries.join(centre, "token").filter((F.col("component") != F.col("c_component")) & _possible(percent, "", "c_"))
        few = met.groupBy("set", F.pmod(F.hash("c_set"), F.lit(FIRST_PARTNERS))).agg(F.min("c_set").alias("c_set"))
        few = _ordered(few.select(F.col("set").alias("a"), F.col("c_set").alias("b"))).distinct()
        few = materialize(few.join(tested, ["a", "b"], "left_anti"), "first-partners")
        homes = _merged(homes, verify.links(few))
        tested = tested.unionByName(few)

    rest = _meeting(apart.drop("component").join(lookup_side(homes, MAX_BROADCAST_KEYS), "set"), percent)
    homes = _merged(homes, verify.links(rest.join(tested, ["a", "b"], "left_anti")))

    rows = signed.select("id", "n", "set").join(homes, "set", "left")
    rows = materialize(rows.select("id", "n", F.coalesce("component", "set").alias("component")), "components")
    least = rows.filter("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def _meeting(entries: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs of sets from different components that meet at a shingle and pass
    the bounds. A pair that shares the shingle before as well has met at that one, where the
    bounds are wider, and isn't made again."""
    x, y = (entries.select("token", *[F.col(c).alias(f"{s}_{c}") for c in entries.columns if c != "token"]) for s in "xy")
    new = (F.col("x_before") == 0) | (F.col("x_before") != F.col("y_before"))
    met = x.join(y, "token").filter((F.col("x_component") < F.col("y_component")) & new & _possible(percent, "x_", "y_"))
    return _ordered(met.select(F.col("x_set").alias("a"), F.col("y_set").alias("b"))).distinct()


def _apart(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """The pairs whose sets lie in different components, with both components."""
    for side in "ab":
        pairs = pairs.join(homes.select(F.col("set").alias(side), F.col("component").alias(f"{side}_home")), side)
    return pairs.filter("a_home != b_home")


def _merged(homes: DataFrame, links: DataFrame) -> DataFrame:
    """Every set's component after some more links: only the components that they join are
    searched, not the links within them again."""
    joined = _apart(links, homes).select(F.col("a_home").alias("a"), F.col("b_home").alias("b"))
    found = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("_to"))
    moved = homes.join(lookup_side(found, MAX_BROADCAST_KEYS), "component", "left")
    return materialize(moved.select("set", F.coalesce("_to", "component").alias("component")), "homes")


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def drop_near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each component of near copies, columns unchanged.

    The document with the least id stays, one with a null id only if all are null;
    documents without words all stay. Rows are told apart by a number of their own, so
    ids may repeat or be null.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_number"), F.col(id_col).alias("_id"), F.struct("*").alias("_row"))
    rows = materialize(rows, "numbered")
    texts = rows.select("_number", F.col("_row")[text_col].alias("_text"))
    found = near_copy_components(texts, percent, "_number", "_text").select("_number", "component_id")
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_number"))
    kept = rows.select("_number", "_id").join(found, "_number").groupBy("component_id").agg(first.alias("_first"))
    return rows.join(kept.select(F.col("_first._number").alias("_number")), "_number", "left_semi").select("_row.*")
