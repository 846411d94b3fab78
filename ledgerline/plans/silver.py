"""Bronze to silver as lazy DataFrames.

The contract feed goes through three stages, and a row rejected by one is
not seen by the next:

1. schema: every declared column present and parsable;
2. range: configured value ranges;
3. keys: product and location exist in their validated registers, and the
   canonical bank name is a member of the bank dimension.

The bank dimension is built from the bank spellings of range-valid rows,
so the feed is read twice: once to collect distinct spellings (a partial
aggregation whose small result is written as a table), once to annotate
every row with its first failure. All other inputs are small registers joined by
size-checked broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..execution import lookup_side, materialize, spread
from ..model import (
    CATEGORIES,
    BANKS,
    FACT,
    FACT_PASSTHROUGH,
    FACT_SPEC,
    LOCATION_SPEC,
    LOCATIONS,
    PRODUCT_SPEC,
    PRODUCTS,
)
from ..operators import validate as V
from ..operators.conform import build_dimension, crosswalk_ids, extend_dimension, name_crosswalk, unmapped_names
from ..sources.tables import RawTables

FACT_RAW_COLUMNS = tuple(FACT_SPEC.column_names) + FACT_PASSTHROUGH


def _typed(name: str) -> Column:
    return F.col(f"{V.TYPED}.{name}")


@dataclass
class SilverPlan:
    """Lazy silver tables and rejection logs computed from raw tables.

    ``materialize_crosswalk`` writes the bank crosswalk once (off for a
    micro-batch, whose crosswalk is small and used once); ``spread_feed``
    spreads a feed read in few partitions (off for a stream). ``known_banks``
    are members of an earlier refresh, which keep their names and ids.
    """

    raw: RawTables
    known_banks: DataFrame | None = None
    materialize_crosswalk: bool = True
    spread_feed: bool = True

    # ---- registers -------------------------------------------------------
    @cached_property
    def products_annotated(self) -> DataFrame:
        return V.enforce_schema(self.raw.products, PRODUCT_SPEC)

    @cached_property
    def products_typed(self) -> DataFrame:
        """Products passing schema enforcement (before the category check)."""
        return V.typed_rows(self.products_annotated, PRODUCT_SPEC)

    @cached_property
    def locations_annotated(self) -> DataFrame:
        return V.enforce_schema(self.raw.locations, LOCATION_SPEC)

    @cached_property
    def silver_locations(self) -> DataFrame:
        """Locations passing schema enforcement; names kept as written."""
        return V.typed_rows(self.locations_annotated, LOCATION_SPEC)

    @cached_property
    def category_crosswalk_names(self) -> DataFrame:
        return name_crosswalk(self.products_typed, "category")

    @cached_property
    def dim_categoria(self) -> DataFrame:
        return build_dimension(self.category_crosswalk_names, "dim_categoria_id")

    @cached_property
    def category_crosswalk(self) -> DataFrame:
        return crosswalk_ids(self.category_crosswalk_names, self.dim_categoria, "dim_categoria_id")

    @cached_property
    def products_conformed(self) -> DataFrame:
        """Typed products with the id of their category member (null if none)."""
        xwalk = lookup_side(self.category_crosswalk.select(
            F.col("raw_value").alias("_category"), "dim_categoria_id"))
        return self.products_typed.join(
            xwalk, self.products_typed["category"] == xwalk["_category"], "left"
        ).drop("_category")

    @cached_property
    def silver_products(self) -> DataFrame:
        """Typed products whose canonical category is a member, with its id."""
        return self.products_conformed.where(F.col("dim_categoria_id").isNotNull()).select(
            "product_id", "product_name", "tenor_months", "base_rate_apr", "dim_categoria_id"
        )

    @cached_property
    def unmapped_categories(self) -> DataFrame:
        return unmapped_names(self.category_crosswalk_names, self.dim_categoria, PRODUCTS, "category")

    # ---- contract feed ---------------------------------------------------
    @cached_property
    def fact_schema_annotated(self) -> DataFrame:
        """Raw fact rows with typed values, schema failure and range failure."""
        fact = spread(self.raw.fact) if self.spread_feed else self.raw.fact
        annotated = V.enforce_schema(fact, FACT_SPEC)
        return annotated.withColumn(V.RANGE_ERROR, V.range_error(FACT_SPEC.ranges, _typed))

    @cached_property
    def typed_contracts(self) -> DataFrame:
        return V.typed_rows(self.fact_schema_annotated, FACT_SPEC, FACT_PASSTHROUGH)

    @cached_property
    def range_valid(self) -> DataFrame:
        """Bank text of typed rows passing the range rules: the source of the
        bank dimension."""
        return V.keep_where(
            self.fact_schema_annotated,
            F.col(V.SCHEMA_ERROR).isNull() & F.col(V.RANGE_ERROR).isNull(),
            [F.col("bank")],
        )

    @cached_property
    def bank_crosswalk_names(self) -> DataFrame:
        """Distinct raw bank spellings of range-valid rows, canonicalised.

        Written once under the shared folder: it is the one result of the
        first pass over the feed, and everything downstream (dimension, ids,
        size checks) reuses it.
        """
        xwalk = name_crosswalk(self.range_valid, "bank", self.raw.aliases)
        if self.materialize_crosswalk:
            xwalk = materialize(xwalk, "bank-crosswalk")
        return xwalk

    @cached_property
    def dim_banks(self) -> DataFrame:
        if self.known_banks is not None:
            return extend_dimension(self.bank_crosswalk_names, "dim_banks_id", self.known_banks)
        return build_dimension(self.bank_crosswalk_names, "dim_banks_id", commonest=True)

    @cached_property
    def bank_crosswalk(self) -> DataFrame:
        """Each raw spelling with canonical name, match key and member id."""
        return crosswalk_ids(self.bank_crosswalk_names, self.dim_banks, "dim_banks_id")

    @cached_property
    def unmapped_banks(self) -> DataFrame:
        return unmapped_names(self.bank_crosswalk_names, self.dim_banks, FACT, "bank")

    @cached_property
    def fact_annotated(self) -> DataFrame:
        """Every raw fact row with its stage outcome.

        Adds ``bank_canonical``, ``dim_banks_id`` and the first failure as
        ``stage`` ('schema', 'range' or 'key'), ``coluna`` and ``tipo_erro``;
        all three are null for rows that reach silver.
        """
        df = self.fact_schema_annotated.withColumns({
            "_product_id": _typed("product_id"),
            "_location_id": _typed("location_id"),
        })
        df = V.flag_key_present(df, "_product_id", self.products_typed, "product_id", "_has_product")
        df = V.flag_key_present(df, "_location_id", self.silver_locations, "location_id", "_has_location")
        xwalk = lookup_side(self.bank_crosswalk.select(
            F.col("raw_value").alias("_bank_raw"),
            F.col("canonical_name").alias("bank_canonical"),
            "dim_banks_id",
        ))
        df = df.join(xwalk, df["bank"] == xwalk["_bank_raw"], "left").drop("_bank_raw")
        key_failure = V.first_failure(
            [
                (~F.col("_has_product"), F.lit("product_id")),
                (~F.col("_has_location"), F.lit("location_id")),
                (F.col("dim_banks_id").isNull(), F.lit("dim_banks_id")),
            ],
            "string",
        )
        schema_err, range_err = F.col(V.SCHEMA_ERROR), F.col(V.RANGE_ERROR)
        stage = (
            F.when(schema_err.isNotNull(), F.lit("schema"))
            .when(range_err.isNotNull(), F.lit("range"))
            .when(key_failure.isNotNull(), F.lit("key"))
        )
        return df.withColumns({
            "stage": stage,
            "coluna": F.when(schema_err.isNotNull(), schema_err["coluna"])
            .when(range_err.isNotNull(), range_err["coluna"])
            .otherwise(key_failure),
            "tipo_erro": F.when(schema_err.isNotNull(), schema_err["tipo_erro"])
            .when(range_err.isNotNull(), range_err["tipo_erro"])
            .when(key_failure.isNotNull(), F.lit("FK_NOT_FOUND")),
        }).drop("_product_id", "_location_id", "_has_product", "_has_location")

    @cached_property
    def silver_fact(self) -> DataFrame:
        """Rows passing every stage: typed columns without ``bank``, plus ``dim_banks_id``."""
        cols = [c for c in FACT_SPEC.column_names if c != "bank"]
        return V.keep_where(self.fact_annotated, F.col("stage").isNull(), [
            *[_typed(c).alias(c) for c in cols],
            *[F.col(c) for c in FACT_PASSTHROUGH],
            F.col("dim_banks_id").cast("bigint").alias("dim_banks_id"),
        ])

    @cached_property
    def rejected_contracts(self) -> DataFrame:
        """Raw rows that do not reach silver, with stage, column and error."""
        return V.keep_where(
            self.fact_annotated,
            F.col("stage").isNotNull(),
            [F.col(c) for c in (*FACT_RAW_COLUMNS, "stage", "coluna", "tipo_erro")],
        )

    @cached_property
    def orphan_contracts(self) -> DataFrame:
        """Range-valid rows dropped by the key checks, with the failed key."""
        return V.keep_where(self.fact_annotated, F.col("stage") == "key", [
            _typed("contract_id").alias("contract_id"),
            _typed("ano_mes").alias("ano_mes"),
            F.col("bank_canonical").alias("bank"),
            _typed("product_id").alias("product_id"),
            _typed("location_id").alias("location_id"),
            F.col("received_at"),
            F.col("source_file"),
            F.col("coluna").alias("failed_key"),
        ])

    @cached_property
    def type_violations(self) -> DataFrame:
        """Schema rejections of all three raw tables."""
        return (
            V.schema_violations(self.fact_schema_annotated, FACT)
            .unionByName(V.schema_violations(self.products_annotated, PRODUCTS))
            .unionByName(V.schema_violations(self.locations_annotated, LOCATIONS))
        )

    @cached_property
    def range_violations(self) -> DataFrame:
        err = F.col(V.RANGE_ERROR)
        return V.keep_where(self.fact_schema_annotated, F.col(V.SCHEMA_ERROR).isNull() & err.isNotNull(), [
            F.lit(FACT).alias("tabela"),
            err["coluna"].alias("coluna"),
            err["tipo_erro"].alias("tipo_erro"),
            err["valor"].alias("valor"),
            _typed("contract_id").alias("contract_id"),
        ])

    @cached_property
    def category_orphans(self) -> DataFrame:
        """Typed products dropped because their category is not a member."""
        return self.products_conformed.where(F.col("dim_categoria_id").isNull())

    @cached_property
    def products_staged(self) -> DataFrame:
        """Raw product rows with their rejection stage: 'schema', 'key'
        (category not a member) or null when kept."""
        xwalk = lookup_side(self.category_crosswalk.select(
            F.col("raw_value").alias("_category"), "dim_categoria_id"))
        df = self.products_annotated.join(
            xwalk, self.products_annotated["category"] == xwalk["_category"], "left")
        return df.withColumn(
            "stage",
            F.when(F.col(V.SCHEMA_ERROR).isNotNull(), F.lit("schema"))
            .when(F.col("dim_categoria_id").isNull(), F.lit("key")),
        )

    @cached_property
    def locations_staged(self) -> DataFrame:
        return self.locations_annotated.withColumn(
            "stage", F.when(F.col(V.SCHEMA_ERROR).isNotNull(), F.lit("schema")))

    @cached_property
    def foreign_key_report(self) -> DataFrame:
        """One record per checked key that dropped rows, with the rows dropped."""
        fact = V.keep_where(self.fact_annotated, F.col("stage") == "key", [F.col("coluna")]).groupBy("coluna").agg(
            F.count(F.lit(1)).alias("rows_dropped")
        ).select(F.lit(FACT).alias("tabela"), "coluna", "rows_dropped")
        products = self.category_orphans.agg(F.count(F.lit(1)).alias("rows_dropped")).select(
            F.lit(PRODUCTS).alias("tabela"), F.lit("dim_categoria_id").alias("coluna"), "rows_dropped"
        )
        return fact.unionByName(products).where(F.col("rows_dropped") > 0).select(
            "tabela", "coluna", F.lit("FK_NOT_FOUND").alias("tipo_erro"), "rows_dropped"
        )

    def violation_logs(self) -> list[DataFrame]:
        """Every log of the run, in report order (missing columns aside)."""
        from ..operators.report import foreign_key_log, range_log

        return [
            self.type_violations,
            range_log(self.range_violations),
            self.unmapped_banks,
            self.unmapped_categories,
            foreign_key_log(self.foreign_key_report),
        ]

    def missing_columns(self) -> list[tuple[str, str]]:
        """(table, column) for every declared column absent from its raw table."""
        out = []
        for table, df, spec in (
            (FACT, self.raw.fact, FACT_SPEC),
            (PRODUCTS, self.raw.products, PRODUCT_SPEC),
            (LOCATIONS, self.raw.locations, LOCATION_SPEC),
        ):
            out.extend((table, c) for c in V.missing_columns(df, spec))
        return out


# Tables a silver refresh stores.
SILVER_TABLES = (FACT, PRODUCTS, LOCATIONS, BANKS, CATEGORIES)
