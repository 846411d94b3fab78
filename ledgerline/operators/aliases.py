"""Suggest aliases for misspelt names.

Two names are alike when their compared forms (no accents, case, spaces or
punctuation) differ by at most one edit in five characters. Names that can be
alike share a piece: cut the longer form into one piece more than the edits
allowed, and some piece stands unchanged in the other form, near its own place.
Joining on those pieces finds every alike pair without comparing all names.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..execution import materialize

# Tasks carry this module's functions, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One edit is allowed for each full run of this many characters of the longer form.
CHARACTERS_PER_EDIT = 5


def compared_form(name: str | None) -> str:
    """Letters and digits of the decomposed, lower-cased name: ``Ipê-Roxo`` gives ``iperoxo``."""
    text = unicodedata.normalize("NFD", name or "").lower()
    return "".join(c for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def _compared_forms(names: pd.Series) -> pd.Series:
    return names.map(compared_form)


def _pieces(names: DataFrame) -> DataFrame:
    """Every form cut into one piece more than the edits that its length allows."""
    numbered = names.select("*", F.length("form").alias("size")).select(
        "*", F.expr(f"explode(sequence(0, size div {CHARACTERS_PER_EDIT}))").alias("piece_no")
    )
    start, end = _piece_bounds("size")
    return numbered.select("name", "rank", "form", "size", "piece_no", F.expr(f"substring(form, {start} + 1, {end} - {start})").alias("piece"))


def _piece_bounds(size: str) -> tuple[str, str]:
    pieces = f"({size} div {CHARACTERS_PER_EDIT} + 1)"
    return f"(piece_no * {size} div {pieces})", f"((piece_no + 1) * {size} div {pieces})"


def _places(names: DataFrame) -> DataFrame:
    """Every text that a piece of an alike form, at least as long, could match in this one.

    Of the pieces that stand unchanged, the first with no spare edit before it has
    moved by at most ``piece_no`` places, and what follows it holds only the edits left.
    """
    edits = f"size div {CHARACTERS_PER_EDIT}"
    per = CHARACTERS_PER_EDIT
    longer = names.select("*", F.length("form").alias("own")).select(
        "*", F.expr(f"explode(sequence(own, own * {per} div {per - 1}))").alias("size")
    )
    numbered = longer.select("*", F.expr(f"explode(sequence(0, {edits}))").alias("piece_no"))
    start, end = _piece_bounds("size")
    first = f"greatest(0, {start} - piece_no, {start} + own - size - ({edits} - piece_no))"
    last = f"least(own - ({end} - {start}), {start} + piece_no, {start} + own - size + ({edits} - piece_no))"
    placed = numbered.withColumns({"_first": F.expr(first), "_last": F.expr(last)}).where("_first <= _last")
    return placed.select("*", F.expr("explode(sequence(_first, _last))").alias("_at")).select(
        F.col("name").alias("other"), F.col("rank").alias("other_rank"), F.col("form").alias("other_form"),
        "size", "piece_no", F.expr(f"substring(form, _at + 1, {end} - {start})").alias("piece"),
    )


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs of alike names: ``later`` and ``earlier`` (structs of rank and name) and distance.

    ``names`` has name, rank (unique and orderable) and form (not empty).
    """
    met = _pieces(names).join(_places(names), ["size", "piece_no", "piece"]).where("rank <> other_rank")
    one, other = F.struct("rank", "name"), F.struct(F.col("other_rank").alias("rank"), F.col("other").alias("name"))
    return (
        met.select("size", F.greatest(one, other).alias("later"), F.least(one, other).alias("earlier"),
                   F.levenshtein("form", "other_form").alias("distance"))
        .where(F.col("distance") * CHARACTERS_PER_EDIT <= F.col("size"))
        .select("later", "earlier", "distance")
        .distinct()
    )


def suggest_aliases(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Alias rows to add for names that look like misspellings of another.

    ``names`` has each name once with its number of source rows (name, name_rows);
    ``aliases`` is the alias table in use. Official names of that table come first, then
    the others, each by most rows, then in code-point order. In this order each name that
    isn't official becomes an alias of the first earlier name that is alike and no alias
    itself. Names without letters and digits are left out.

    Names are settled in steps, all those whose earlier alike names are settled at once,
    so the number of steps follows the longest chain of alike names, not their number.

    Returns alias, nome_oficial, alias_rows and distance.
    """
    official = aliases.select(F.col("nome_oficial").alias("name")).distinct().withColumn("official", F.lit(True))
    ranked = names.join(official, "name", "left").select(
        "name", F.col("name_rows").cast("bigint").alias("name_rows"), F.pandas_udf(_compared_forms, "string")("name").alias("form"),
        F.struct(F.col("official").isNull().alias("added"), (-F.col("name_rows")).alias("rows"), "name").alias("rank"),
    )
    ranked = materialize(ranked.where("form <> ''"), "ranked-names")
    pairs = materialize(alike_names(ranked.select("name", "rank", "form")).where("later.rank.added"), "alike-names")

    # ``stays`` is true for a name that is no alias, false for an alias, null while open.
    settled = pairs.select(F.inline(F.array(
        F.struct(F.col("later.name").alias("name"), F.lit(True).alias("open")),
        F.struct(F.col("earlier.name").alias("name"), F.lit(False).alias("open")),
    ))).groupBy("name").agg(F.when(~F.max("open"), F.lit(True)).alias("stays"))
    settled = materialize(settled, "settled-names")
    while not settled.where("stays is null").isEmpty():
        earlier = settled.select(F.col("name").alias("_earlier"), F.col("stays").alias("_stays"))
        seen = pairs.join(earlier, pairs["earlier.name"] == earlier["_earlier"]).groupBy(F.col("later.name").alias("name")).agg(
            F.when(F.bool_or("_stays"), F.lit(False)).when(F.count_if(F.col("_stays").isNull()) == 0, F.lit(True)).alias("_next")
        )
        settled = materialize(
            settled.join(seen, "name", "left").select("name", F.coalesce("stays", "_next").alias("stays")), "settled-names"
        )

    staying = settled.where("stays").select(F.col("name").alias("_official"))
    first = pairs.join(staying, pairs["earlier.name"] == staying["_official"]).groupBy(F.col("later.name").alias("alias")).agg(
        F.min(F.struct("earlier", "distance")).alias("_first")
    )
    aliased = settled.where("not stays").select(F.col("name").alias("alias"))
    rows = ranked.select(F.col("name").alias("alias"), F.col("name_rows").alias("alias_rows"))
    return first.join(aliased, "alias").join(rows, "alias").select(
        "alias", F.col("_first.earlier.name").alias("nome_oficial"), "alias_rows", F.col("_first.distance").alias("distance")
    )
