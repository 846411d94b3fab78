"""Reference SQL: what each job returns, stated independently in DuckDB SQL.

The statements read the raw tables registered as views under their own
names (``fato_contratos``, ``dim_produto``, ``dim_localidade``,
``bank_aliases``, ``sql_requests``). Tests run them in DuckDB and compare
the Spark jobs' results with them. They restate the rules directly instead
of reusing the Spark expressions, so a misreading in one shows up as a
difference.
"""

from __future__ import annotations

# Unicode White_Space characters, as code points.
_WS_CODES = (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
_WS = "||".join(f"chr({c})" for c in _WS_CODES)

# Exact tokens that count as a missing value.
_TOKENS = "'#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','None','n/a','null'"
_STAGING_TOKENS = (
    "'','#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN',"
    "'<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'"
)
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def _missing(col: str, number: bool = False) -> str:
    base = f"({col} IS NULL OR {_strip(col)} = '' OR lower({col}) = 'nan' OR {col} IN ({_TOKENS}))"
    if number:
        base = f"({base} OR regexp_full_match({_strip(col)}, '[+-]?[nN][aA][nN]'))"
    return base


def _parse(col: str, kind: str) -> str:
    s = _strip(col)
    if kind == "integer":
        d = f"TRY_CAST({s} AS DOUBLE)"
        return (
            f"CASE WHEN regexp_full_match({s}, '{_NUMBER_RE}') AND isfinite({d}) "
            f"AND abs({d}) < 9.2e18 THEN CAST(trunc({d}) AS BIGINT) END"
        )
    if kind == "number":
        d = f"TRY_CAST({s} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({s}, '{_NUMBER_RE}') AND isfinite({d}) THEN {d} END"
    if kind == "year_month":
        return (
            f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}(0[1-9]|1[0-2])(\\.0)?') "
            f"THEN make_date(CAST(substr({s}, 1, 4) AS INT), CAST(substr({s}, 5, 2) AS INT), 1) END"
        )
    return col


def _typed_cte(name: str, table: str, columns: list[tuple[str, str]], extra: str = "") -> str:
    """A CTE with typed columns ``t_<c>``, raw columns and the first failure."""
    cases = []
    for c, kind in columns:
        cases.append(f"WHEN {_missing(c, kind == 'number')} THEN {{'coluna': '{c}', 'tipo_erro': 'NOT_NULL_VIOLATION', 'valor': CAST({c} AS VARCHAR)}}")
        cases.append(f"WHEN ({_parse(c, kind)}) IS NULL THEN {{'coluna': '{c}', 'tipo_erro': 'TYPE_CAST_ERROR', 'valor': CAST({c} AS VARCHAR)}}")
    typed = ", ".join(f"{_parse(c, k)} AS t_{c}" for c, k in columns)
    return f"{name} AS (SELECT *, {typed}, CASE {' '.join(cases)} END AS err{extra} FROM {table})"


_FACT_COLUMNS = [
    ("contract_id", "text"), ("ano_mes", "year_month"), ("bank", "text"), ("product_id", "integer"),
    ("location_id", "integer"), ("units", "integer"), ("financed_amount", "number"),
    ("outstanding_balance", "number"), ("dpd", "integer"), ("delinquent_amount_30p", "number"),
    ("risk_score", "number"),
]
_PRODUCT_COLUMNS = [
    ("product_id", "integer"), ("product_name", "text"), ("category", "text"),
    ("tenor_months", "integer"), ("base_rate_apr", "number"),
]
_LOCATION_COLUMNS = [
    ("location_id", "integer"), ("location_name", "text"), ("macro_region", "text"), ("risk_factor_region", "number"),
]


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '')"
    )


def _key(x: str) -> str:
    return f"regexp_replace(lower({x}), '[^a-z0-9]', '', 'g')"


# The silver stages as CTEs: typed tables, range check, both dimensions,
# key checks and the gold rows.
STAGES_SQL = f"""
{_typed_cte('fact_typed', 'fato_contratos', _FACT_COLUMNS)},
{_typed_cte('products_typed_all', 'dim_produto', _PRODUCT_COLUMNS)},
{_typed_cte('locations_typed_all', 'dim_localidade', _LOCATION_COLUMNS)},
fact_ranged AS (
  SELECT *, CASE
    WHEN err IS NOT NULL THEN NULL
    WHEN t_financed_amount < 0 THEN {{'coluna': 'financed_amount', 'tipo_erro': 'MIN_VIOLATION', 'valor': t_financed_amount}}
    WHEN t_outstanding_balance < 0 THEN {{'coluna': 'outstanding_balance', 'tipo_erro': 'MIN_VIOLATION', 'valor': t_outstanding_balance}}
    WHEN t_delinquent_amount_30p < 0 THEN {{'coluna': 'delinquent_amount_30p', 'tipo_erro': 'MIN_VIOLATION', 'valor': t_delinquent_amount_30p}}
    WHEN t_units < 0 THEN {{'coluna': 'units', 'tipo_erro': 'MIN_VIOLATION', 'valor': CAST(t_units AS DOUBLE)}}
    WHEN t_risk_score < 0 THEN {{'coluna': 'risk_score', 'tipo_erro': 'MIN_VIOLATION', 'valor': t_risk_score}}
    WHEN t_risk_score > 1 THEN {{'coluna': 'risk_score', 'tipo_erro': 'MAX_VIOLATION', 'valor': t_risk_score}}
  END AS rerr FROM fact_typed
),
range_ok AS (SELECT * FROM fact_ranged WHERE err IS NULL AND rerr IS NULL),
products_typed AS (SELECT * FROM products_typed_all WHERE err IS NULL),
locations_typed AS (SELECT * FROM locations_typed_all WHERE err IS NULL),
bank_names AS (
  SELECT raw_value, coalesce(a.nome_oficial, titled) AS canonical_name, spelling_rows
  FROM (SELECT bank AS raw_value, {_title(_strip('bank'))} AS titled, count(*) AS spelling_rows FROM range_ok GROUP BY ALL) b
  LEFT JOIN (SELECT DISTINCT alias, nome_oficial FROM bank_aliases) a ON a.alias = b.titled
),
dim_banks AS (
  SELECT CAST(row_number() OVER (ORDER BY nome_oficial) AS BIGINT) AS dim_banks_id, nome_oficial
  FROM (
    SELECT canonical_name AS nome_oficial FROM bank_names GROUP BY canonical_name
    QUALIFY row_number() OVER (PARTITION BY {_key('canonical_name')} ORDER BY sum(spelling_rows) DESC, canonical_name) = 1
  )
),
bank_xwalk AS (
  SELECT b.raw_value, b.canonical_name, {_key('b.canonical_name')} AS match_key, d.dim_banks_id
  FROM bank_names b LEFT JOIN dim_banks d ON d.nome_oficial = b.canonical_name
),
category_names AS (
  SELECT DISTINCT category AS raw_value, {_title(_strip('category'))} AS canonical_name FROM products_typed
),
dim_categoria AS (
  SELECT CAST(row_number() OVER (ORDER BY nome_oficial) AS BIGINT) AS dim_categoria_id, nome_oficial
  FROM (SELECT min(canonical_name) AS nome_oficial FROM category_names GROUP BY {_key('canonical_name')})
),
products_conformed AS (
  SELECT p.*, d.dim_categoria_id FROM products_typed p
  LEFT JOIN category_names c ON c.raw_value = p.category
  LEFT JOIN dim_categoria d ON d.nome_oficial = c.canonical_name
),
silver_products AS (
  SELECT t_product_id AS product_id, t_product_name AS product_name, t_tenor_months AS tenor_months,
         t_base_rate_apr AS base_rate_apr, dim_categoria_id
  FROM products_conformed WHERE dim_categoria_id IS NOT NULL
),
silver_locations AS (
  SELECT t_location_id AS location_id, t_location_name AS location_name, t_macro_region AS macro_region,
         t_risk_factor_region AS risk_factor_region FROM locations_typed
),
fact_keyed AS (
  SELECT r.*, x.canonical_name AS bank_canonical, x.dim_banks_id,
    CASE
      WHEN r.t_product_id NOT IN (SELECT t_product_id FROM products_typed) THEN 'product_id'
      WHEN r.t_location_id NOT IN (SELECT location_id FROM silver_locations) THEN 'location_id'
      WHEN x.dim_banks_id IS NULL THEN 'dim_banks_id'
    END AS failed_key
  FROM range_ok r LEFT JOIN bank_xwalk x ON x.raw_value = r.bank
),
silver_fact AS (
  SELECT t_contract_id AS contract_id, t_ano_mes AS ano_mes, t_product_id AS product_id,
         t_location_id AS location_id, t_units AS units, t_financed_amount AS financed_amount,
         t_outstanding_balance AS outstanding_balance, t_dpd AS dpd,
         t_delinquent_amount_30p AS delinquent_amount_30p, t_risk_score AS risk_score,
         received_at, source_file, dim_banks_id
  FROM fact_keyed WHERE failed_key IS NULL
),
gold AS (
  SELECT f.contract_id, f.ano_mes, f.dim_banks_id, b.nome_oficial AS bank_name,
    CAST(CASE WHEN b.nome_oficial = 'Banco Tucano' THEN 0 ELSE 1 END AS INT) AS is_competitor,
    p.product_id, p.product_name, c.nome_oficial AS category_name, p.tenor_months AS prazo,
    p.base_rate_apr AS taxa_base, l.location_id, l.location_name, l.macro_region,
    l.risk_factor_region AS regional_risk_factor, f.units, f.financed_amount, f.outstanding_balance,
    f.dpd AS dpd_30, f.risk_score,
    CASE WHEN f.financed_amount = 0 THEN NULL ELSE f.outstanding_balance / f.financed_amount END AS pct_amortized,
    CAST(CASE WHEN f.dpd >= 30 THEN 1 ELSE 0 END AS INT) AS is_high_risk
  FROM silver_fact f
  LEFT JOIN dim_banks b ON b.dim_banks_id = f.dim_banks_id
  LEFT JOIN silver_products p ON p.product_id = f.product_id
  LEFT JOIN dim_categoria c ON c.dim_categoria_id = p.dim_categoria_id
  LEFT JOIN silver_locations l ON l.location_id = f.location_id
)
"""


def _with(select: str) -> str:
    """A statement over the silver stages; one that starts with a comma adds CTEs of its own."""
    return f"WITH {STAGES_SQL.strip()}\n{select}"


STAGE_TEXT_COLUMNS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_STAGING_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c, _ in _FACT_COLUMNS
) + ", received_at, source_file FROM fato_contratos"

TYPED_CONTRACTS_SQL = _with(
    "SELECT " + ", ".join(f"t_{c} AS {c}" for c, _ in _FACT_COLUMNS)
    + ", received_at, source_file FROM fact_typed WHERE err IS NULL"
)
SILVER_PRODUCTS_SQL = _with("SELECT * FROM silver_products")
SILVER_LOCATIONS_SQL = _with("SELECT * FROM silver_locations")
BANK_DIMENSION_SQL = _with("SELECT * FROM dim_banks")
CATEGORY_DIMENSION_SQL = _with("SELECT * FROM dim_categoria")
BANK_NAME_CROSSWALK_SQL = _with("SELECT raw_value, canonical_name, match_key, dim_banks_id FROM bank_xwalk")
UNMAPPED_BANK_NAMES_SQL = _with(
    "SELECT DISTINCT 'fato_contratos' AS tabela, 'bank' AS coluna, 'DIMENSION_NOT_FOUND' AS tipo_erro, "
    "canonical_name AS valor_encontrado FROM bank_xwalk WHERE dim_banks_id IS NULL"
)
TYPE_VIOLATIONS_SQL = _with(
    "SELECT 'fato_contratos' AS tabela, err.coluna, err.tipo_erro, err.valor AS valor_encontrado FROM fact_typed WHERE err IS NOT NULL "
    "UNION ALL SELECT 'dim_produto', err.coluna, err.tipo_erro, err.valor FROM products_typed_all WHERE err IS NOT NULL "
    "UNION ALL SELECT 'dim_localidade', err.coluna, err.tipo_erro, err.valor FROM locations_typed_all WHERE err IS NOT NULL"
)
RANGE_VIOLATIONS_SQL = _with(
    "SELECT 'fato_contratos' AS tabela, rerr.coluna, rerr.tipo_erro, rerr.valor AS valor, t_contract_id AS contract_id "
    "FROM fact_ranged WHERE rerr IS NOT NULL"
)
FOREIGN_KEY_REPORT_SQL = _with(
    "SELECT 'fato_contratos' AS tabela, failed_key AS coluna, 'FK_NOT_FOUND' AS tipo_erro, "
    "CAST(count(*) AS BIGINT) AS rows_dropped FROM fact_keyed WHERE failed_key IS NOT NULL GROUP BY failed_key "
    "UNION ALL SELECT 'dim_produto', 'dim_categoria_id', 'FK_NOT_FOUND', CAST(count(*) AS BIGINT) "
    "FROM products_conformed WHERE dim_categoria_id IS NULL HAVING count(*) > 0"
)
ORPHAN_CONTRACTS_SQL = _with(
    "SELECT t_contract_id AS contract_id, t_ano_mes AS ano_mes, bank_canonical AS bank, t_product_id AS product_id, "
    "t_location_id AS location_id, received_at, source_file, failed_key FROM fact_keyed WHERE failed_key IS NOT NULL"
)
STAGE_ROW_COUNTS_SQL = _with(
    "SELECT 'fato_contratos' AS tabela, CAST((SELECT count(*) FROM fact_typed) AS BIGINT) AS rows_in, "
    "CAST((SELECT count(*) FROM fact_typed WHERE err IS NOT NULL) AS BIGINT) AS rejected_schema, "
    "CAST((SELECT count(*) FROM fact_ranged WHERE rerr IS NOT NULL) AS BIGINT) AS rejected_range, "
    "CAST((SELECT count(*) FROM fact_keyed WHERE failed_key IS NOT NULL) AS BIGINT) AS rejected_key, "
    "CAST((SELECT count(*) FROM silver_fact) AS BIGINT) AS rows_out "
    "UNION ALL SELECT 'dim_produto', (SELECT count(*) FROM products_typed_all), "
    "(SELECT count(*) FROM products_typed_all WHERE err IS NOT NULL), 0, "
    "(SELECT count(*) FROM products_conformed WHERE dim_categoria_id IS NULL), (SELECT count(*) FROM silver_products) "
    "UNION ALL SELECT 'dim_localidade', (SELECT count(*) FROM locations_typed_all), "
    "(SELECT count(*) FROM locations_typed_all WHERE err IS NOT NULL), 0, 0, (SELECT count(*) FROM silver_locations)"
)
SILVER_REFRESH_SQL = _with("SELECT * FROM silver_fact")
GOLD_SQL = _with("SELECT * FROM gold")
# Gold after the files of one delivery were withdrawn.
WITHDRAW_DELIVERY_SQL = GOLD_SQL.replace(
    "FROM silver_fact f\n", "FROM (SELECT * FROM silver_fact WHERE NOT starts_with(source_file, 'remessa_202403')) f\n"
)
DUPLICATE_KEYS_SQL = _with(
    "SELECT 'fato_contratos' AS tabela, 'contract_id' AS coluna, contract_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
    "FROM silver_fact WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_produto', 'product_id', CAST(t_product_id AS VARCHAR), count(*) FROM products_typed GROUP BY t_product_id HAVING count(*) > 1 "
    "UNION ALL SELECT 'dim_localidade', 'location_id', CAST(location_id AS VARCHAR), count(*) FROM silver_locations GROUP BY location_id HAVING count(*) > 1"
)
DOCUMENTED_RANGE_CHECK_SQL = _with(
    "SELECT * FROM (SELECT 'fato_contratos' AS tabela, contract_id AS row_key, CASE "
    "WHEN financed_amount <= 0 THEN {'coluna': 'financed_amount', 'tipo_erro': 'MIN_VIOLATION', 'valor': financed_amount} "
    "WHEN dpd < 0 THEN {'coluna': 'dpd', 'tipo_erro': 'MIN_VIOLATION', 'valor': CAST(dpd AS DOUBLE)} "
    "WHEN dpd > 120 THEN {'coluna': 'dpd', 'tipo_erro': 'MAX_VIOLATION', 'valor': CAST(dpd AS DOUBLE)} END AS e FROM silver_fact "
    "UNION ALL SELECT 'dim_produto', CAST(product_id AS VARCHAR), CASE "
    "WHEN tenor_months < 1 THEN {'coluna': 'tenor_months', 'tipo_erro': 'MIN_VIOLATION', 'valor': CAST(tenor_months AS DOUBLE)} "
    "WHEN tenor_months > 240 THEN {'coluna': 'tenor_months', 'tipo_erro': 'MAX_VIOLATION', 'valor': CAST(tenor_months AS DOUBLE)} END "
    "FROM silver_products) WHERE e IS NOT NULL"
).replace("SELECT * FROM (SELECT", "SELECT tabela, row_key, e.coluna AS coluna, e.tipo_erro AS tipo_erro, e.valor AS valor FROM (SELECT", 1)

# ---- KPIs over gold -------------------------------------------------------------

TOTAL_VOLUME_SQL = _with("SELECT coalesce(sum(financed_amount), 0.0) AS total_volume FROM gold")
ACTIVE_CONTRACTS_SQL = _with("SELECT CAST(count(*) AS BIGINT) AS active_contracts FROM gold")
MEAN_RISK_SQL = _with("SELECT 100 * avg(risk_score) AS mean_risk FROM gold")
MARKET_SHARE_SQL = _with(
    "SELECT coalesce(100.0 * sum(CASE WHEN bank_name = 'Banco Tucano' THEN financed_amount ELSE 0 END) "
    "/ nullif(sum(financed_amount), 0), 0.0) AS market_share FROM gold"
)
DISTINCT_OPTIONS_SQL = _with(
    "SELECT DISTINCT 'bank_name' AS option_column, bank_name AS option_value FROM gold WHERE bank_name IS NOT NULL "
    "UNION SELECT DISTINCT 'product_name', product_name FROM gold WHERE product_name IS NOT NULL "
    "UNION SELECT DISTINCT 'location_name', location_name FROM gold WHERE location_name IS NOT NULL"
)
VOLUME_BY_MONTH_SQL = _with(
    "SELECT strftime(ano_mes, '%Y-%m') AS ano_mes, bank_name, sum(financed_amount) AS financed_amount "
    "FROM gold WHERE ano_mes IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
VOLUME_BY_LOCATION_MONTH_SQL = _with(
    "SELECT location_name, bank_name, strftime(ano_mes, '%Y%m') AS ano_mes, sum(financed_amount) AS financed_amount "
    "FROM gold WHERE location_name IS NOT NULL AND bank_name IS NOT NULL AND ano_mes IS NOT NULL GROUP BY 1, 2, 3"
)
VOLUME_BY_PRODUCT_SQL = _with(
    "SELECT product_name, bank_name, sum(financed_amount) AS financed_amount FROM gold "
    "WHERE product_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
VOLUME_BY_LOCATION_SQL = _with(
    "SELECT location_name, bank_name, sum(financed_amount) AS financed_amount FROM gold "
    "WHERE location_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
TOP_LOCATION_PRODUCT_SQL = _with(
    "SELECT location_name, product_name, sum(financed_amount) AS financed_amount FROM gold "
    "WHERE bank_name = 'Banco Lince' AND location_name IS NOT NULL AND product_name IS NOT NULL "
    "GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 1"
)
RISK_VOLUME_CONTRACTS_SQL = _with(
    "SELECT product_name, bank_name, sum(financed_amount) AS financed_amount, avg(risk_score) AS risk_score, "
    "CAST(count(contract_id) AS BIGINT) AS contract_id FROM gold "
    "WHERE product_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
RISKY_PRODUCTS_SQL = RISK_VOLUME_CONTRACTS_SQL + " HAVING avg(risk_score) > 0.10"
_SLICE = "bank_name IN ('Banco Tucano', 'Financeira Siriema') AND location_name IN ('Vila Alegre', 'Porto do Juá')"
SLICE_FILTER_SQL = _with(f"SELECT * FROM gold WHERE {_SLICE}")
HEADLINE_KPIS_SQL = _with(
    "SELECT coalesce(sum(financed_amount), 0.0) AS volume, "
    "coalesce(100.0 * sum(CASE WHEN bank_name = 'Banco Tucano' THEN financed_amount ELSE 0 END) / nullif(sum(financed_amount), 0), 0.0) AS market_share, "
    f"CAST(count(*) AS BIGINT) AS contracts, 100 * avg(risk_score) AS mean_risk FROM gold WHERE {_SLICE}"
)
BANK_VOLUME_BREAKDOWN_SQL = _with(
    "SELECT bank_name, sum(financed_amount) AS volume, CAST(count(*) AS BIGINT) AS contracts, "
    "100.0 * sum(financed_amount) / nullif((SELECT sum(financed_amount) FROM gold), 0) AS pct_volume "
    "FROM gold WHERE bank_name IS NOT NULL GROUP BY 1"
)
MARKET_SHARE_ALL_BANKS_SQL = _with(
    "SELECT bank_name, coalesce(100.0 * sum(financed_amount) / nullif((SELECT sum(financed_amount) FROM gold), 0), 0.0) AS market_share "
    "FROM gold WHERE bank_name IS NOT NULL GROUP BY 1"
)
CONTRACTS_BY_BANK_SQL = _with(
    "SELECT bank_name, CAST(count(contract_id) AS BIGINT) AS contracts, "
    "100.0 * count(contract_id) / (SELECT count(*) FROM gold) AS pct_rows FROM gold WHERE bank_name IS NOT NULL GROUP BY 1"
)
_BAND = (
    "CASE WHEN m < 3 THEN 'low' WHEN m < 7 THEN 'moderate' WHEN m < 12 THEN 'elevated' "
    "WHEN m >= 12 THEN 'critical' END"
)
RISK_BAND_SQL = _with(f"SELECT m AS mean_risk, {_BAND} AS band FROM (SELECT 100 * avg(risk_score) AS m FROM gold)")
RISK_BAND_BY_BANK_SQL = _with(
    f"SELECT bank_name, m AS mean_risk, {_BAND} AS band FROM "
    "(SELECT bank_name, 100 * avg(risk_score) AS m FROM gold WHERE bank_name IS NOT NULL GROUP BY 1)"
)
HIGH_RISK_RATE_SQL = _with(
    "SELECT CAST(count(*) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk_contracts, "
    "100.0 * count(*) FILTER (WHERE is_high_risk = 1) / nullif(count(*), 0) AS high_risk_pct FROM gold"
)
PERIOD_COVERAGE_SQL = _with(
    "SELECT CAST(count(DISTINCT ano_mes) AS BIGINT) AS months, min(ano_mes) AS first_month, max(ano_mes) AS last_month FROM gold"
)
DIMENSION_CARDINALITIES_SQL = _with(
    "SELECT CAST(count(DISTINCT product_name) AS BIGINT) AS products, CAST(count(DISTINCT location_name) AS BIGINT) AS locations, "
    "CAST(count(DISTINCT macro_region) AS BIGINT) AS macro_regions FROM gold"
)
BANK_RISK_SUMMARY_SQL = _with(
    "SELECT bank_name, round_even(sum(v), 4) AS volume_sum, round_even(avg(v), 4) AS volume_mean, "
    "round_even(avg(r), 4) AS risk_mean, round_even(max(r), 4) AS risk_max, round_even(min(r), 4) AS risk_min, "
    "CAST(sum(n) AS BIGINT) AS contracts_sum FROM (SELECT product_name, bank_name, sum(financed_amount) AS v, "
    "avg(risk_score) AS r, count(contract_id) AS n FROM gold WHERE product_name IS NOT NULL AND bank_name IS NOT NULL "
    "GROUP BY 1, 2) GROUP BY 1"
)
RANK_LOCATIONS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY financed_amount DESC, location_name, bank_name) AS BIGINT) AS position, "
    "location_name, bank_name, financed_amount FROM (SELECT location_name, bank_name, sum(financed_amount) AS financed_amount "
    "FROM gold WHERE location_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2)"
)
RISK_ALERTS_SQL = _with(
    "SELECT contract_id, ano_mes, bank_name, risk_score, "
    "CASE WHEN risk_score >= 0.12 THEN 'critical' WHEN risk_score >= 0.07 THEN 'elevated' END AS score_alert, "
    "CAST(CASE WHEN is_high_risk = 1 THEN 1 ELSE 0 END AS INT) AS delay_alert, "
    "CAST(CASE WHEN regional_risk_factor > 1 THEN 1 ELSE 0 END AS INT) AS region_alert FROM gold"
)
MONTHLY_MARKET_SHARE_SQL = _with(
    "SELECT ano_mes, bank_name, volume, coalesce(100.0 * volume / nullif(sum(volume) OVER (PARTITION BY ano_mes), 0), 0.0) AS market_share "
    "FROM (SELECT ano_mes, bank_name, sum(financed_amount) AS volume FROM gold "
    "WHERE ano_mes IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2)"
)
BANK_MONTH_SCORECARD_SQL = _with(
    "SELECT ano_mes, bank_name, sum(financed_amount) AS volume, sum(outstanding_balance) AS outstanding, "
    "CAST(count(*) AS BIGINT) AS contracts, avg(risk_score) AS mean_risk, "
    "count(*) FILTER (WHERE is_high_risk = 1) / count(*) AS high_risk_share "
    "FROM gold WHERE ano_mes IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_VOLUME_RISK_SQL = _with(
    "SELECT category_name, bank_name, sum(financed_amount) AS volume, avg(risk_score) AS mean_risk, "
    "CAST(count(*) AS BIGINT) AS contracts FROM gold WHERE category_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2"
)
MACRO_REGION_SUMMARY_SQL = _with(
    "SELECT macro_region, sum(financed_amount) AS volume, CAST(count(*) AS BIGINT) AS contracts, "
    "avg(risk_score) AS mean_risk, avg(regional_risk_factor) AS mean_regional_factor "
    "FROM gold WHERE macro_region IS NOT NULL GROUP BY 1"
)
DELINQUENT_EXPOSURE_BY_BANK_SQL = _with(
    "SELECT bank_name, CAST(count(*) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk_contracts, "
    "coalesce(sum(outstanding_balance) FILTER (WHERE is_high_risk = 1), 0.0) AS exposure, "
    "100.0 * coalesce(sum(outstanding_balance) FILTER (WHERE is_high_risk = 1), 0.0) / nullif(sum(outstanding_balance), 0) AS exposure_pct "
    "FROM gold WHERE bank_name IS NOT NULL GROUP BY 1"
)
LOCATION_PRODUCT_SHARE_SQL = _with(
    "SELECT location_name, product_name, bank_name, volume, "
    "coalesce(100.0 * volume / nullif(sum(volume) OVER (PARTITION BY location_name, product_name), 0), 0.0) AS share "
    "FROM (SELECT location_name, product_name, bank_name, sum(financed_amount) AS volume FROM gold "
    "WHERE location_name IS NOT NULL AND product_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2, 3)"
)
TABLE_SHAPE_SQL = _with("SELECT CAST(count(*) AS BIGINT) AS rows, CAST(21 AS INT) AS columns FROM gold")
DESCRIBE_MEASURES_SQL = _with(" UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST(count({m}) AS BIGINT) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, "
    f"CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50, "
    f"quantile_cont({m}, 0.75) AS q75, CAST(max({m}) AS DOUBLE) AS max FROM gold"
    for m in ("financed_amount", "outstanding_balance", "units", "dpd_30", "risk_score")
))
PREVIEW_ROWS_SQL = _with(
    "SELECT * FROM gold ORDER BY " + ", ".join(
        f"{c} ASC NULLS FIRST" for c in (
            "contract_id", "ano_mes", "dim_banks_id", "bank_name", "is_competitor", "product_id", "product_name",
            "category_name", "prazo", "taxa_base", "location_id", "location_name", "macro_region",
            "regional_risk_factor", "units", "financed_amount", "outstanding_balance", "dpd_30", "risk_score",
            "pct_amortized", "is_high_risk",
        )
    ) + " LIMIT 10"
)
ADHOC_MONTHLY_SERIES_SQL = _with(
    "SELECT strftime(ano_mes, '%Y%m') AS ano_mes, sum(financed_amount) AS volume, CAST(count(*) AS BIGINT) AS contracts, "
    "avg(risk_score) AS mean_risk FROM gold GROUP BY 1"
)
ADHOC_MARKET_SHARE_SQL = _with(
    "SELECT 100.0 * sum(CASE WHEN bank_name = 'Banco Tucano' THEN financed_amount ELSE 0 END) "
    "/ nullif(sum(financed_amount), 0) AS market_share FROM gold"
)
ADHOC_PRODUCT_LEADER_SQL = _with(
    "SELECT product_name, bank_name AS leader_bank, v AS total_volume, r AS mean_risk, r > 0.07 AS alert FROM ("
    "SELECT product_name, bank_name, v, r, row_number() OVER (PARTITION BY product_name ORDER BY v DESC, bank_name) AS k "
    "FROM (SELECT product_name, bank_name, sum(financed_amount) AS v, avg(risk_score) AS r FROM gold "
    "WHERE product_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2)) WHERE k = 1"
)
_WORD = r"[\p{L}\p{N}_]"
_BANNED = ("insert", "update", "delete", "drop", "create", "alter", "truncate", "attach", "detach", "copy",
           "pragma", "export", "import", "with", "join")
SCREEN_SQL_REQUESTS_SQL = (
    "SELECT request_id, reason IS NULL AS accepted, reason FROM (SELECT request_id, CASE "
    f"WHEN NOT starts_with(lower(trim(sql_text, {_WS})), 'select') THEN 'not_select' "
    + " ".join(
        f"WHEN regexp_matches(lower(trim(sql_text, {_WS})), '(^|[^\\p{{L}}\\p{{N}}_]){w}($|[^\\p{{L}}\\p{{N}}_])') THEN '{w}'"
        for w in _BANNED
    )
    + " END AS reason FROM sql_requests)"
)

# ---- streaming -------------------------------------------------------------------

_STREAM_ACCEPTED = (
    "SELECT r.*, x.canonical_name AS bank_canonical FROM range_ok r LEFT JOIN bank_xwalk x ON x.raw_value = r.bank "
    "WHERE r.t_product_id IN (SELECT t_product_id FROM products_typed) "
    "AND r.t_location_id IN (SELECT location_id FROM silver_locations)"
)
STREAM_SILVER_VALIDATION_SQL = _with(
    "SELECT t_contract_id AS contract_id, t_ano_mes AS ano_mes, bank_canonical AS bank, t_product_id AS product_id, "
    "t_location_id AS location_id, t_units AS units, t_financed_amount AS financed_amount, "
    "t_outstanding_balance AS outstanding_balance, t_dpd AS dpd, t_delinquent_amount_30p AS delinquent_amount_30p, "
    f"t_risk_score AS risk_score, received_at, source_file FROM ({_STREAM_ACCEPTED})"
)
STREAM_MONTHLY_VOLUME_SQL = _with(
    "SELECT t_ano_mes AS ano_mes, bank_canonical AS bank, sum(t_financed_amount) AS financed_amount, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({_STREAM_ACCEPTED}) GROUP BY 1, 2"
)

# ---- feed monitoring ----------------------------------------------------------------

LATE_ARRIVALS_SQL = _with(
    "SELECT b.nome_oficial AS bank_name, f.ano_mes, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE date_diff('day', last_day(f.ano_mes), CAST(f.received_at AS DATE)) > 21) AS BIGINT) AS late_rows, "
    "count(*) FILTER (WHERE date_diff('day', last_day(f.ano_mes), CAST(f.received_at AS DATE)) > 21) / count(*) AS late_share, "
    "avg(date_diff('day', last_day(f.ano_mes), CAST(f.received_at AS DATE))) AS mean_delay_days, "
    "CAST(max(date_diff('day', last_day(f.ano_mes), CAST(f.received_at AS DATE))) AS INT) AS max_delay_days "
    "FROM silver_fact f JOIN dim_banks b ON b.dim_banks_id = f.dim_banks_id "
    "WHERE f.received_at IS NOT NULL GROUP BY 1, 2"
)
LATEST_CONTRACT_STATE_SQL = _with(
    "SELECT contract_id, ano_mes, product_id, location_id, units, financed_amount, outstanding_balance, dpd, "
    "delinquent_amount_30p, risk_score, received_at, source_file, dim_banks_id, versions FROM ("
    "SELECT *, CAST(count(*) OVER (PARTITION BY contract_id, ano_mes) AS BIGINT) AS versions, "
    "row_number() OVER (PARTITION BY contract_id, ano_mes ORDER BY received_at DESC, source_file DESC, "
    "outstanding_balance DESC, dpd DESC, risk_score DESC, financed_amount DESC, units DESC, "
    "delinquent_amount_30p DESC, product_id DESC, location_id DESC, dim_banks_id DESC) AS k "
    "FROM silver_fact) WHERE k = 1"
)
FILE_REJECTION_RATES_SQL = _with(
    "SELECT source_file, CAST(count(*) AS BIGINT) AS rows_in, "
    "CAST(count(*) FILTER (WHERE err IS NOT NULL) AS BIGINT) AS rejected_schema, "
    "CAST(count(*) FILTER (WHERE err IS NULL AND rerr IS NOT NULL) AS BIGINT) AS rejected_range, "
    "CAST(count(*) FILTER (WHERE fk IS NOT NULL) AS BIGINT) AS rejected_key, "
    "CAST(count(*) FILTER (WHERE err IS NULL AND rerr IS NULL AND fk IS NULL) AS BIGINT) AS rows_out, "
    "100.0 * count(*) FILTER (WHERE err IS NOT NULL OR rerr IS NOT NULL OR fk IS NOT NULL) / count(*) AS rejected_pct "
    "FROM (SELECT r.source_file, r.err, r.rerr, CASE WHEN r.err IS NULL AND r.rerr IS NULL THEN CASE "
    "WHEN r.t_product_id NOT IN (SELECT t_product_id FROM products_typed) THEN 'product_id' "
    "WHEN r.t_location_id NOT IN (SELECT location_id FROM silver_locations) THEN 'location_id' "
    "WHEN x.dim_banks_id IS NULL THEN 'dim_banks_id' END END AS fk "
    "FROM fact_ranged r LEFT JOIN bank_xwalk x ON x.raw_value = r.bank) GROUP BY 1"
)

_SHARE_SHIFT = (
    "SELECT m.ano_mes, b.bank_name, {share} AS market_share, "
    "CASE WHEN EXISTS (SELECT 1 FROM per WHERE per.ano_mes = m.ano_mes - INTERVAL 1 MONTH) THEN {before} END AS previous_share "
    "FROM (SELECT DISTINCT ano_mes FROM per) m CROSS JOIN (SELECT DISTINCT bank_name FROM per) b"
).format(
    share="coalesce((SELECT s FROM per WHERE per.ano_mes = m.ano_mes AND per.bank_name = b.bank_name), 0.0)",
    before="coalesce((SELECT s FROM per WHERE per.ano_mes = m.ano_mes - INTERVAL 1 MONTH AND per.bank_name = b.bank_name), 0.0)",
)
_SHARES = (
    "(SELECT ano_mes, bank_name, coalesce(100.0 * v / nullif(sum(v) OVER (PARTITION BY ano_mes), 0), 0.0) AS s FROM "
    "(SELECT ano_mes, bank_name, sum(financed_amount) AS v FROM gold WHERE ano_mes IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2))"
)
_SHIFTS = (
    f"(WITH per AS MATERIALIZED {_SHARES} SELECT *, market_share - previous_share AS share_change, "
    f"coalesce(market_share - previous_share < -1.0, false) AS dropped FROM ({_SHARE_SHIFT}))"
)
BANK_SHARE_SHIFT_SQL = _with(f"SELECT * FROM {_SHIFTS}")
CONCENTRATION_INDEX_SQL = _with(
    "SELECT ano_mes, product_name, location_name, sum(v) AS volume, CAST(count(*) AS BIGINT) AS banks, "
    "sum(v * v) / nullif(sum(v) * sum(v), 0) AS herfindahl FROM "
    "(SELECT ano_mes, product_name, location_name, bank_name, sum(financed_amount) AS v FROM gold WHERE ano_mes IS NOT NULL "
    "AND product_name IS NOT NULL AND location_name IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3"
)
DASHBOARD_SUMMARY_SQL = _with(
    "SELECT ano_mes, bank_name, product_name, location_name, sum(financed_amount) AS volume, CAST(count(*) AS BIGINT) AS contracts, "
    "sum(risk_score) AS risk_sum, CAST(count(*) FILTER (WHERE is_high_risk = 1) AS BIGINT) AS high_risk_contracts "
    "FROM gold GROUP BY 1, 2, 3, 4"
)
MONTHLY_ALERTS_SQL = _with(
    "SELECT ano_mes, CASE WHEN round(r, 9) >= 0.12 THEN 'critical_risk' ELSE 'elevated_risk' END AS alert, bank_name AS subject, r AS value "
    "FROM (SELECT ano_mes, bank_name, avg(risk_score) AS r FROM gold WHERE ano_mes IS NOT NULL AND bank_name IS NOT NULL GROUP BY 1, 2) "
    "WHERE round(r, 9) >= 0.07 "
    f"UNION ALL SELECT ano_mes, 'share_drop', bank_name, share_change FROM {_SHIFTS} WHERE dropped "
    + " ".join(
        f"UNION ALL SELECT ano_mes, 'concentration', '{c}', sum(v * v) / (sum(v) * sum(v)) FROM "
        f"(SELECT ano_mes, {c}, sum(financed_amount) AS v FROM gold WHERE ano_mes IS NOT NULL AND {c} IS NOT NULL GROUP BY 1, 2) "
        "GROUP BY 1 HAVING sum(v) > 0 AND sum(v * v) / (sum(v) * sum(v)) > 0.25"
        for c in ("bank_name", "product_name", "location_name")
    )
)

# Limits at five median absolute deviations from the median, of logarithms.
PROPOSED_LIMITS_SQL = _with("""
SELECT product_id, coluna, count(*) AS contracts, exp(any_value(m)) AS typical_value, exp(any_value(m - 5 * d)) AS lower_limit,
       exp(any_value(m + 5 * d)) AS upper_limit, count_if(round(away, 9) > round(5 * d, 9)) AS outside
FROM (
  SELECT *, median(away) OVER (PARTITION BY product_id, coluna) AS d FROM (
    SELECT *, abs(v - m) AS away FROM (
      SELECT *, median(v) OVER (PARTITION BY product_id, coluna) AS m FROM (
        SELECT product_id, 'financed_amount' AS coluna, ln(financed_amount) AS v FROM silver_fact WHERE financed_amount > 0
        UNION ALL
        SELECT product_id, 'outstanding_balance', ln(outstanding_balance) FROM silver_fact WHERE outstanding_balance > 0
      ))))
GROUP BY product_id, coluna""")

_HIGHEST = "coalesce(max(strength) OVER (PARTITION BY dimension, value ORDER BY ano_mes ROWS BETWEEN {} AND {}), -1)"
VOLUME_BREAKS_SQL = _with(f""", sums AS (
  SELECT dimension, value, ano_mes, sum(financed_amount) AS volume FROM (
    SELECT 'bank_name' AS dimension, bank_name AS value, ano_mes, financed_amount FROM gold
    UNION ALL SELECT 'product_name', product_name, ano_mes, financed_amount FROM gold
    UNION ALL SELECT 'location_name', location_name, ano_mes, financed_amount FROM gold
  ) WHERE value IS NOT NULL GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series((SELECT min(ano_mes) FROM gold), (SELECT max(ano_mes) FROM gold), INTERVAL 1 MONTH)) AS DATE) AS ano_mes
), series AS (
  SELECT v.dimension, v.value, m.ano_mes, coalesce(s.volume, 0) AS volume
  FROM (SELECT DISTINCT dimension, value FROM sums) v CROSS JOIN months m LEFT JOIN sums s USING (dimension, value, ano_mes)
), judged AS (
  SELECT dimension, value, ano_mes, avg(volume) OVER b AS level_before, avg(volume) OVER a AS level_after,
         sqrt((var_samp(volume) OVER b + var_samp(volume) OVER a) / 2) AS spread, count(*) OVER b + count(*) OVER a AS n
  FROM series
  WINDOW b AS (PARTITION BY dimension, value ORDER BY ano_mes ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY dimension, value ORDER BY ano_mes ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
), strengths AS (
  SELECT *, CASE WHEN spread > 0 THEN round(abs(level_after - level_before) / spread, 9)
                 WHEN level_after <> level_before THEN CAST('inf' AS DOUBLE) ELSE 0 END AS strength
  FROM judged WHERE n = 12
), peaks AS (
  SELECT *, {_HIGHEST.format('5 PRECEDING', '1 PRECEDING')} AS earlier, {_HIGHEST.format('1 FOLLOWING', '5 FOLLOWING')} AS later FROM strengths
)
SELECT dimension, value, ano_mes, level_before, level_after, strength FROM peaks
WHERE strength >= 2 AND earlier < strength AND later <= strength""")


# Bank names walked one by one in their order; each finds the first name kept so far that is alike.
def _form(name: str) -> str:
    return f"regexp_replace(lower(strip_accents({name})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"


ALIAS_SUGGESTIONS_SQL = _with(f"""SELECT * FROM (WITH RECURSIVE names AS (
  SELECT canonical_name AS name, {_form('canonical_name')} AS form, CAST(sum(spelling_rows) AS BIGINT) AS n,
         canonical_name IN (SELECT nome_oficial FROM bank_aliases) AS official
  FROM bank_names GROUP BY canonical_name
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY official DESC, n DESC, name) AS i FROM names WHERE form <> ''
), walk AS (
  SELECT CAST(0 AS BIGINT) AS i, CAST([] AS STRUCT(name VARCHAR, form VARCHAR)[]) AS kept,
         CAST(NULL AS STRUCT(name VARCHAR, form VARCHAR)) AS found
  UNION ALL
  SELECT i, CASE WHEN hit IS NULL THEN list_append(kept, {{'name': name, 'form': form}}) ELSE kept END, hit
  FROM (
    SELECT o.i, o.name, o.form, w.kept, CASE WHEN NOT o.official THEN list_filter(w.kept, lambda k:
             5 * levenshtein(k.form, o.form) <= greatest(length(k.form), length(o.form)))[1] END AS hit
    FROM walk w JOIN ordered o ON o.i = w.i + 1
  )
)
SELECT o.name AS alias, w.found.name AS nome_oficial, o.n AS alias_rows, CAST(levenshtein(w.found.form, o.form) AS INT) AS distance
FROM walk w JOIN ordered o USING (i) WHERE w.found IS NOT NULL)""")

STREAM_CORRECTIONS_SQL = _with(f"""SELECT * FROM (
  SELECT t_contract_id AS contract_id, t_ano_mes AS ano_mes, received_at, t_outstanding_balance AS outstanding_balance, t_dpd AS dpd,
         t_risk_score AS risk_score, lag(t_outstanding_balance) OVER v AS previous_balance, lag(t_dpd) OVER v AS previous_dpd,
         lag(t_risk_score) OVER v AS previous_score
  FROM ({_STREAM_ACCEPTED})
  WINDOW v AS (PARTITION BY t_contract_id, t_ano_mes ORDER BY received_at, t_outstanding_balance, t_dpd, t_risk_score)
) WHERE outstanding_balance <> previous_balance OR dpd <> previous_dpd OR risk_score <> previous_score""")

QUALITY_ALERTS_SQL = _with("""SELECT * EXCLUDE (sd), coalesce(round(rejection_rate, 9) > round(usual_rate + 3 * sd, 9), false) AS alert FROM (
  WITH records AS MATERIALIZED (
    SELECT received_at, coalesce(err.coluna, rerr.coluna) AS coluna, coalesce(err.tipo_erro, rerr.tipo_erro) AS tipo_erro
    FROM fact_ranged WHERE err IS NOT NULL OR rerr IS NOT NULL
    UNION ALL SELECT received_at, failed_key, CASE WHEN failed_key IS NOT NULL THEN 'FK_NOT_FOUND' END FROM fact_keyed
  ), rates AS MATERIALIZED (
    SELECT m.received_month, e.coluna, e.tipo_erro, m.received,
           (SELECT count(*) FROM records r WHERE date_trunc('month', r.received_at) = m.received_month
            AND r.coluna = e.coluna AND r.tipo_erro = e.tipo_erro) AS rejected
    FROM (SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS received FROM records GROUP BY 1) m
    CROSS JOIN (SELECT DISTINCT coluna, tipo_erro FROM records WHERE tipo_erro IS NOT NULL) e
  )
  SELECT a.*, 100.0 * a.rejected / a.received AS rejection_rate,
         CASE WHEN count(b.received) >= 6 THEN avg(100.0 * b.rejected / b.received) END AS usual_rate,
         stddev_samp(100.0 * b.rejected / b.received) AS sd
  FROM rates a LEFT JOIN rates b ON b.coluna = a.coluna AND b.tipo_erro = a.tipo_erro
    AND b.received_month < a.received_month AND b.received_month >= a.received_month - INTERVAL 12 MONTH
  GROUP BY ALL)""")

_SILVER_COLUMNS = (
    "contract_id, ano_mes, product_id, location_id, units, financed_amount, outstanding_balance, dpd, delinquent_amount_30p, "
    "risk_score, received_at, source_file, dim_banks_id"
)
VOLUME_RECONCILIATION_SQL = _with(f"""SELECT s.ano_mes, s.bank_name, round(g.v, 2) AS gold_volume, round(g.v - s.v, 2) AS register_surplus,
  round(s.repeated, 2) AS repeat_surplus, round(s.resent, 2) AS resent_surplus, round(s.v - s.repeated - s.resent, 2) AS net_volume
FROM (
  SELECT ano_mes, bank_name, sum(financed_amount) AS v, coalesce(sum(financed_amount) FILTER (WHERE copy > 1), 0) AS repeated,
         coalesce(sum(financed_amount) FILTER (WHERE copy = 1 AND version > 1), 0) AS resent
  FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_id, ano_mes, copy > 1
                                 ORDER BY received_at DESC, financed_amount DESC, bank_name) AS version
    FROM (SELECT f.*, b.nome_oficial AS bank_name, row_number() OVER (PARTITION BY {_SILVER_COLUMNS}) AS copy
          FROM silver_fact f JOIN dim_banks b USING (dim_banks_id))
  ) GROUP BY 1, 2
) s JOIN (SELECT ano_mes, bank_name, sum(financed_amount) AS v FROM gold GROUP BY 1, 2) g USING (ano_mes, bank_name)""")

SHARE_CHANGE_DRIVERS_SQL = _with("""SELECT * FROM (
  WITH long AS MATERIALIZED (
    SELECT ano_mes, bank_name, 'product_name' AS dimension, product_name AS segment, financed_amount AS v FROM gold
    UNION ALL SELECT ano_mes, bank_name, 'location_name', location_name, financed_amount FROM gold
  ), bank AS (SELECT ano_mes, bank_name, dimension, segment, sum(v) AS v FROM long GROUP BY ALL HAVING sum(v) > 0),
  seg AS (SELECT ano_mes, dimension, segment, sum(v) AS v FROM long GROUP BY ALL),
  total AS (SELECT ano_mes, sum(financed_amount) AS v FROM gold GROUP BY ALL HAVING sum(financed_amount) > 0),
  keys AS (
    SELECT ano_mes, bank_name, dimension, segment FROM bank
    UNION SELECT CAST(ano_mes + INTERVAL 1 MONTH AS DATE), bank_name, dimension, segment FROM bank
  ), joined AS (
    SELECT k.*, 100 * coalesce(s1.v, 0) / t1.v AS w1, 100 * coalesce(s0.v, 0) / t0.v AS w0,
           CASE WHEN s1.v > 0 THEN coalesce(b1.v, 0) / s1.v END AS q1, CASE WHEN s0.v > 0 THEN coalesce(b0.v, 0) / s0.v END AS q0
    FROM keys k JOIN total t1 ON t1.ano_mes = k.ano_mes JOIN total t0 ON t0.ano_mes = k.ano_mes - INTERVAL 1 MONTH
    LEFT JOIN seg s1 ON s1.ano_mes = k.ano_mes AND s1.dimension = k.dimension AND s1.segment IS NOT DISTINCT FROM k.segment
    LEFT JOIN seg s0 ON s0.ano_mes = t0.ano_mes AND s0.dimension = k.dimension AND s0.segment IS NOT DISTINCT FROM k.segment
    LEFT JOIN bank b1 ON b1.ano_mes = k.ano_mes AND b1.dimension = k.dimension AND b1.segment IS NOT DISTINCT FROM k.segment AND b1.bank_name = k.bank_name
    LEFT JOIN bank b0 ON b0.ano_mes = t0.ano_mes AND b0.dimension = k.dimension AND b0.segment IS NOT DISTINCT FROM k.segment AND b0.bank_name = k.bank_name
  )
  SELECT ano_mes, bank_name, dimension, segment, round((w1 - w0) * (coalesce(q1, q0) + coalesce(q0, q1)) / 2, 9) AS demand_effect,
         round((coalesce(q1, q0) - coalesce(q0, q1)) * (w1 + w0) / 2, 9) AS competition_effect
  FROM joined)""")

# Every late row against every other one of its month and bank.
SCORE_BACKTEST_SQL = _with("""SELECT * FROM (
  WITH f AS MATERIALIZED (SELECT ano_mes, nome_oficial AS bank_name, dpd >= 30 AS late, risk_score AS s FROM silver_fact JOIN dim_banks USING (dim_banks_id)),
  sizes AS (SELECT ano_mes, bank_name, count(*) AS contracts, count_if(late) AS late_contracts FROM f GROUP BY ALL),
  wins AS (
    SELECT a.ano_mes, a.bank_name, avg(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS auc
    FROM f a JOIN f b ON a.ano_mes = b.ano_mes AND a.bank_name = b.bank_name AND a.late AND NOT b.late GROUP BY ALL
  ), gaps AS (
    SELECT ano_mes, bank_name, max(abs(l - o)) AS ks FROM (
      SELECT v.ano_mes, v.bank_name, v.s, avg(CAST(f.s <= v.s AS INT)) FILTER (WHERE late) AS l, avg(CAST(f.s <= v.s AS INT)) FILTER (WHERE NOT late) AS o
      FROM (SELECT DISTINCT ano_mes, bank_name, s FROM f) v JOIN f USING (ano_mes, bank_name) GROUP BY ALL) GROUP BY ALL
  )
  SELECT ano_mes, bank_name, contracts, CAST(late_contracts AS BIGINT) AS late_contracts, auc, ks
  FROM sizes LEFT JOIN wins USING (ano_mes, bank_name) LEFT JOIN gaps USING (ano_mes, bank_name))""")
