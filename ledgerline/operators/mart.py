"""The gold wide table and the view published for ad-hoc questions.

Gold joins each valid contract to its bank member, product (with category)
and location. Product and location are left joins: a contract whose product
was dropped from silver for its category keeps one row with that side null,
and a register key delivered twice multiplies the contract's rows, exactly
as a left join does. All four lookups are registers or dimensions, joined by
size-checked broadcast so that a product carrying a large share of
contracts causes no skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..execution import lookup_side
from ..model import GOLD_COLUMNS, SEMANTIC_VIEW_COLUMNS, SEMANTIC_VIEW_NAME


def competitor_flag(bank_name, home_bank: str):
    """0 for the home bank, 1 for every other bank (a null name included)."""
    return F.when(bank_name == F.lit(home_bank), F.lit(0)).otherwise(F.lit(1)).cast("int")


def pct_amortized(outstanding, financed):
    """Outstanding over financed: the fraction still owed, not capped at 1;
    null when financed is 0."""
    return F.try_divide(outstanding, F.nullif(financed, F.lit(0.0)))


def high_risk_flag(dpd):
    """1 from 30 days past due, otherwise 0 (null included)."""
    return F.when(dpd >= 30, F.lit(1)).otherwise(F.lit(0)).cast("int")


def denormalize(
    fact: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    banks: DataFrame,
    categories: DataFrame,
    home_bank: str,
) -> DataFrame:
    """Build gold from silver tables; columns in published order."""
    bank = lookup_side(banks.select(
        F.col("dim_banks_id").alias("_bank_id"), F.col("nome_oficial").alias("bank_name")))
    category = lookup_side(categories.select(
        F.col("dim_categoria_id").alias("_category_id"), F.col("nome_oficial").alias("category_name")))
    product = lookup_side(
        products.join(category, products["dim_categoria_id"] == category["_category_id"], "left")
        .select(
            F.col("product_id").alias("_product_id"),
            "product_name",
            "category_name",
            F.col("tenor_months").alias("prazo"),
            F.col("base_rate_apr").alias("taxa_base"),
        )
    )
    location = lookup_side(locations.select(
        F.col("location_id").alias("_location_id"),
        "location_name",
        "macro_region",
        F.col("risk_factor_region").alias("regional_risk_factor"),
    ))
    joined = (
        fact.join(bank, fact["dim_banks_id"] == bank["_bank_id"], "left")
        .join(product, fact["product_id"] == product["_product_id"], "left")
        .join(location, fact["location_id"] == location["_location_id"], "left")
    )
    return joined.select(
        "contract_id",
        "ano_mes",
        "dim_banks_id",
        "bank_name",
        competitor_flag(F.col("bank_name"), home_bank).alias("is_competitor"),
        F.col("_product_id").alias("product_id"),
        "product_name",
        "category_name",
        "prazo",
        "taxa_base",
        F.col("_location_id").alias("location_id"),
        "location_name",
        "macro_region",
        "regional_risk_factor",
        "units",
        "financed_amount",
        "outstanding_balance",
        F.col("dpd").alias("dpd_30"),
        "risk_score",
        pct_amortized(F.col("outstanding_balance"), F.col("financed_amount")).alias("pct_amortized"),
        high_risk_flag(F.col("dpd")).alias("is_high_risk"),
    ).select(*[F.col(c).cast(t).alias(c) for c, t in GOLD_COLUMNS])


def semantic_view(gold: DataFrame) -> DataFrame:
    """Gold without its three dimension ids, the month as ``yyyyMM`` text."""
    cols = [
        F.date_format("ano_mes", "yyyyMM").alias("ano_mes") if c == "ano_mes" else F.col(c)
        for c in SEMANTIC_VIEW_COLUMNS
    ]
    return gold.select(*cols)


def publish_semantic_view(gold: DataFrame, name: str = SEMANTIC_VIEW_NAME) -> DataFrame:
    """Register the semantic view for ad-hoc SQL and return it."""
    view = semantic_view(gold)
    view.createOrReplaceTempView(name)
    return view
