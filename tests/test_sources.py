"""CSV ingestion binds by header name and keeps text as written; silver
tables can be exposed as staging views."""

from __future__ import annotations

import pytest

from ledgerline.model import LOCATION_SPEC, LOCATIONS
from ledgerline.operators.validate import missing_columns
from ledgerline.sources import Warehouse, ingest_csv_directory, register_staging_views


def test_csv_is_read_by_header_name_as_text(spark, scratch):
    # Made-up register rows; columns deliberately reordered, one extra column.
    with open(f"{scratch}/dim_localidade.csv", "w", encoding="utf-8") as fh:
        fh.write('location_name,risk_factor_region,location_id,macro_region,note\n')
        fh.write('"Vila ""Nova""",1.05,007,Sul,x\n')
        fh.write('Porto, NA ,502,,\n')
    with open(f"{scratch}/unrelated.csv", "w", encoding="utf-8") as fh:
        fh.write("a\n1\n")
    tables = ingest_csv_directory(spark, scratch, {LOCATIONS: LOCATION_SPEC})
    assert list(tables) == [LOCATIONS]
    rows = sorted(tuple(r) for r in tables[LOCATIONS].select("location_id", "location_name", "risk_factor_region", "macro_region", "note").collect())
    assert rows == [("007", 'Vila "Nova"', "1.05", "Sul", "x"), ("502", "Porto", " NA ", None, None)]
    assert missing_columns(tables[LOCATIONS], LOCATION_SPEC) == []


def test_missing_csv_names_the_table(spark, scratch):
    with pytest.raises(FileNotFoundError, match=LOCATIONS):
        ingest_csv_directory(spark, scratch, {LOCATIONS: LOCATION_SPEC})


def test_staging_views_skip_quality_tables(spark, scratch):
    wh = Warehouse(scratch)
    spark.createDataFrame([(1,)], "x int").write.parquet(wh.silver("dim_banks"))
    names = register_staging_views(spark, wh, ("dim_banks", "quality_report"))
    assert names == ["stg_dim_banks"]
    assert spark.table("stg_dim_banks").count() == 1
