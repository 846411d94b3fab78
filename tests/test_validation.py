"""Schema, range and key validation on hand-built raw rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.model import FACT_SPEC, LOCATION_SPEC, PRODUCT_SPEC
from ledgerline.operators import validate as V
from ledgerline.operators.conform import build_dimension, crosswalk_ids, name_crosswalk, unmapped_names
from ledgerline.plans.silver import SilverPlan
from ledgerline.sources.tables import RawTables

FACT_COLUMNS = ", ".join(f"{c} string" for c in FACT_SPEC.column_names) + ", received_at timestamp_ntz, source_file string"


def fact_row(**over):
    """A made-up raw contract record for the test; ``over`` replaces fields."""
    row = dict(
        contract_id="CT1", ano_mes="202401", bank="Banco Tucano", product_id="1001", location_id="501",
        units="1", financed_amount="100.00", outstanding_balance="30", dpd="0",
        delinquent_amount_30p="0", risk_score="0.05", received_at=None, source_file="remessa_20240201_lote001.csv",
    )
    row.update(over)
    return tuple(row[c] for c in [*FACT_SPEC.column_names, "received_at", "source_file"])


@pytest.fixture()
def registers(spark):
    products = spark.createDataFrame(
        [("1001", "Prod A", "Capital de Giro", "36", "0.2"), ("1002", "Prod B", "capital-de-giro", "24", "0.1"),
         ("1003", "Prod C", "Consignado", "doze", "0.3")],
        ", ".join(f"{c} string" for c in PRODUCT_SPEC.column_names),
    )
    locations = spark.createDataFrame(
        [("501", "Vila", "Sul", "1.1"), ("502", "Porto", None, "0.9")],
        ", ".join(f"{c} string" for c in LOCATION_SPEC.column_names),
    )
    aliases = spark.createDataFrame([("Tucano", "Banco Tucano"), ("banco lince", "Banco Lince")], "alias string, nome_oficial string")
    return products, locations, aliases


def test_first_failure_follows_declaration_order(spark):
    rows = [
        fact_row(),
        fact_row(contract_id=None, ano_mes="202513"),        # missing before the bad month
        fact_row(ano_mes="202513", financed_amount="abc"),   # month before amount
        fact_row(financed_amount="NaN"),                     # NaN counts as missing
        fact_row(units="-1", risk_score="2"),                # range: units before score
        fact_row(risk_score="1.5"),
        fact_row(risk_score="1"),                            # bound passes
    ]
    df = spark.createDataFrame(rows, FACT_COLUMNS)
    annotated = V.enforce_schema(df, FACT_SPEC).withColumn(
        V.RANGE_ERROR, V.range_error(FACT_SPEC.ranges, lambda c: F.col(f"typed.{c}"))
    )
    got = [
        (r["schema_error"]["coluna"] if r["schema_error"] else None, r["schema_error"]["tipo_erro"] if r["schema_error"] else None,
         r["range_error"]["coluna"] if r["range_error"] else None, r["range_error"]["tipo_erro"] if r["range_error"] else None)
        for r in annotated.collect()
    ]
    assert got == [
        (None, None, None, None),
        ("contract_id", "NOT_NULL_VIOLATION", None, None),
        ("ano_mes", "TYPE_CAST_ERROR", None, None),
        ("financed_amount", "NOT_NULL_VIOLATION", None, None),
        (None, None, "units", "MIN_VIOLATION"),
        (None, None, "risk_score", "MAX_VIOLATION"),
        (None, None, None, None),
    ]


def test_missing_declared_column_is_reported_not_checked(spark):
    df = spark.createDataFrame([("1", "x")], "location_id string, location_name string")
    assert V.missing_columns(df, LOCATION_SPEC) == ["macro_region", "risk_factor_region"]
    annotated = V.enforce_schema(df, LOCATION_SPEC)
    assert annotated.select("schema_error").first()[0] is None


def test_silver_and_rejected_rows_account_for_every_input_row(spark, registers):
    products, locations, aliases = registers
    rows = [
        fact_row(contract_id="ok"),
        fact_row(contract_id="ok"),                          # exact repeat is kept
        fact_row(contract_id="alias", bank="tucano"),        # title-cased to an alias key
        fact_row(contract_id="orphan-product", product_id="1999"),
        fact_row(contract_id="orphan-location", location_id="999"),
        fact_row(contract_id="bad-schema", units="2,0"),
        fact_row(contract_id="bad-range", financed_amount="-5"),
        fact_row(contract_id="cat-dropped", product_id="1002"),  # product passes schema, category is not a member
        fact_row(contract_id="second-spelling", bank="Banco-Tucano"),
    ]
    plan = SilverPlan(RawTables(spark.createDataFrame(rows, FACT_COLUMNS), products, locations, aliases))
    silver = sorted(r["contract_id"] for r in plan.silver_fact.collect())
    rejected = {r["contract_id"]: (r["stage"], r["coluna"], r["tipo_erro"]) for r in plan.rejected_contracts.collect()}
    assert silver == ["alias", "cat-dropped", "ok", "ok"]
    assert rejected == {
        "orphan-product": ("key", "product_id", "FK_NOT_FOUND"),
        "orphan-location": ("key", "location_id", "FK_NOT_FOUND"),
        "bad-schema": ("schema", "units", "TYPE_CAST_ERROR"),
        "bad-range": ("range", "financed_amount", "MIN_VIOLATION"),
        "second-spelling": ("key", "dim_banks_id", "FK_NOT_FOUND"),
    }
    assert plan.silver_fact.count() + plan.rejected_contracts.count() == len(rows)
    report = {(r["tabela"], r["coluna"]): r["rows_dropped"] for r in plan.foreign_key_report.collect()}
    assert report == {
        ("fato_contratos", "product_id"): 1, ("fato_contratos", "location_id"): 1,
        ("fato_contratos", "dim_banks_id"): 1, ("dim_produto", "dim_categoria_id"): 1,
    }


def test_dimension_ids_are_dense_in_name_order_on_any_partitioning(spark):
    for parts in (1, 8):
        values = spark.createDataFrame([("b",), ("A",), ("B",), ("a b",), (None,)], "name string").repartition(parts)
        xwalk = name_crosswalk(values, "name")
        dim = build_dimension(xwalk, "id")
        assert [tuple(r) for r in dim.orderBy("id").collect()] == [(1, "A"), (2, "A B"), (3, "B")]
        ids = {r["raw_value"]: r["id"] for r in crosswalk_ids(xwalk, dim, "id").collect()}
        assert ids == {"b": 3, "A": 1, "B": 3, "a b": 2}
        unmapped = unmapped_names(xwalk, dim, "t", "name").collect()
        assert unmapped == []


def test_second_spelling_of_a_key_is_unmapped(spark):
    values = spark.createDataFrame([("Capital De Giro",), ("capital-de-giro",)], "name string")
    xwalk = name_crosswalk(values, "name")
    dim = build_dimension(xwalk, "id")
    assert [r["nome_oficial"] for r in dim.collect()] == ["Capital De Giro"]
    assert [r["valor_encontrado"] for r in unmapped_names(xwalk, dim, "t", "c").collect()] == ["Capital-De-Giro"]


def test_a_bank_is_named_by_its_commonest_spelling(spark):
    names = ["Banco  Tucano"] * 2 + ["BANCO TUCANO"] * 2 + ["banco tucano "] + ["Ipê-Roxo"] * 2 + ["Ipê Roxo"] * 2
    xwalk = name_crosswalk(spark.createDataFrame([(n,) for n in names], "name string"), "name")
    dim = build_dimension(xwalk, "id", commonest=True)
    # Three rows against two; a tie goes to the smaller name.
    assert [tuple(r) for r in dim.orderBy("id").collect()] == [(1, "Banco Tucano"), (2, "Ipê Roxo")]
    assert [r["nome_oficial"] for r in build_dimension(xwalk, "id").orderBy("id").collect()] == ["Banco  Tucano", "Ipê Roxo"]
    ids = {r["raw_value"]: r["id"] for r in crosswalk_ids(xwalk, dim, "id").collect()}
    assert ids == {"Banco  Tucano": None, "BANCO TUCANO": 1, "banco tucano ": 1, "Ipê-Roxo": None, "Ipê Roxo": 2}


def test_duplicate_keys_counts_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [tuple(r) for r in V.duplicate_key_values(df, "t", "k").collect()] == [("t", "k", "1", 2)]
