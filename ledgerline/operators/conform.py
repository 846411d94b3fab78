"""Conform free-text names into dimensions with dense ids.

A raw spelling is stripped and title-cased into its *canonical name*, which
an alias table may replace with an official name. Canonical names that
share a *match key* (letters and digits only) are one member, named by one of
them: banks by the name that most source rows carry, categories by the smallest.
Only spellings whose canonical name equals a member name map to it.

The costly text work runs on distinct raw spellings only (the crosswalk),
which the fact then joins back, instead of on every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..execution import dense_index, lookup_side
from ..functions.text import canonical_text, match_key


def apply_aliases(df: DataFrame, name_col: str, aliases: DataFrame | None, out_col: str) -> DataFrame:
    """Add ``out_col``: the official name when ``name_col`` equals an alias
    exactly, otherwise ``name_col`` itself."""
    if aliases is None:
        return df.withColumn(out_col, F.col(name_col))
    table = lookup_side(
        aliases.select(F.col("alias").alias("_alias"), F.col("nome_oficial").alias("_official"))
        .where(F.col("_alias").isNotNull())
        .dropDuplicates(["_alias"])
    )
    return (
        df.join(table, df[name_col] == table["_alias"], "left")
        .withColumn(out_col, F.coalesce(F.col("_official"), F.col(name_col)))
        .drop("_alias", "_official")
    )


def canonicalize(df: DataFrame, raw_col: str, aliases: DataFrame | None, out_col: str) -> DataFrame:
    """Add ``out_col``, the canonical name of ``raw_col`` (per row)."""
    titled = df.withColumn("_titled", canonical_text(F.col(raw_col)))
    return apply_aliases(titled, "_titled", aliases, out_col).drop("_titled")


def name_crosswalk(values: DataFrame, raw_col: str, aliases: DataFrame | None = None) -> DataFrame:
    """Distinct non-null raw spellings with their canonical name, match key and
    number of rows (``spelling_rows``).

    ``values`` may be the whole fact: the count runs as a partial
    aggregation, so each task ships only the spellings it saw.
    """
    distinct = (
        values.select(F.col(raw_col).alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("spelling_rows"))
    )
    canonical = canonicalize(distinct, "raw_value", aliases, "canonical_name")
    return canonical.withColumn("match_key", match_key(F.col("canonical_name")))


def dimension_members(crosswalk: DataFrame, commonest: bool = False) -> DataFrame:
    """One row per match key with its member's name: the smallest canonical name
    in code-point order or, with ``commonest``, the one that most source rows
    carry (ties: the smallest)."""
    if not commonest:
        return crosswalk.groupBy("match_key").agg(F.min("canonical_name").alias("nome_oficial"))
    names = crosswalk.groupBy("match_key", "canonical_name").agg(F.sum("spelling_rows").alias("_rows"))
    first = F.min(F.struct((-F.col("_rows")).alias("rank"), F.col("canonical_name").alias("name")))
    return names.groupBy("match_key").agg(first.alias("_first")).select("match_key", F.col("_first.name").alias("nome_oficial"))


def build_dimension(crosswalk: DataFrame, id_col: str, commonest: bool = False) -> DataFrame:
    """The members of :func:`dimension_members`, numbered 1..n in name order
    (code-point order)."""
    members = dimension_members(crosswalk, commonest)
    indexed = dense_index(members.select("nome_oficial"), [F.col("nome_oficial")], id_col)
    return indexed.select(id_col, "nome_oficial")


def extend_dimension(crosswalk: DataFrame, id_col: str, known: DataFrame) -> DataFrame:
    """The members of ``known`` as they are, and one more for each match key that
    is new in the crosswalk, named by its commonest name and numbered after the
    largest known id in name order."""
    known_keys = lookup_side(known.select(match_key(F.col("nome_oficial")).alias("match_key")))
    new = dimension_members(crosswalk, commonest=True).join(known_keys, "match_key", "left_anti")
    numbered = dense_index(new.select("nome_oficial"), [F.col("nome_oficial")], "_number")
    last = known.agg(F.max(id_col)).first()[0] or 0
    return known.select(id_col, "nome_oficial").unionByName(
        numbered.select((F.col("_number") + last).alias(id_col), "nome_oficial")
    )


def crosswalk_ids(crosswalk: DataFrame, dimension: DataFrame, id_col: str) -> DataFrame:
    """The crosswalk with the id of the member whose name equals the canonical
    name; null when the spelling's canonical name is not a member name."""
    dim = lookup_side(dimension.select(F.col("nome_oficial").alias("_member"), id_col))
    return (
        crosswalk.join(dim, crosswalk["canonical_name"] == dim["_member"], "left")
        .drop("_member")
        .select("raw_value", "canonical_name", "match_key", id_col)
    )


def unmapped_names(crosswalk: DataFrame, dimension: DataFrame, table: str, column: str) -> DataFrame:
    """One ``DIMENSION_NOT_FOUND`` record per distinct canonical name that is
    no member's name (a second spelling of a member's match key)."""
    names = crosswalk.select("canonical_name").distinct()
    members = lookup_side(dimension.select(F.col("nome_oficial").alias("canonical_name")))
    return names.join(members, "canonical_name", "left_anti").select(
        F.lit(table).alias("tabela"),
        F.lit(column).alias("coluna"),
        F.lit("DIMENSION_NOT_FOUND").alias("tipo_erro"),
        F.col("canonical_name").alias("valor_encontrado"),
    )
