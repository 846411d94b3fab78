"""Row validation: schema enforcement, value ranges and foreign keys.

Every check charges a rejected row to its *first* failure, in declaration
order, as one nullable struct computed by an ordered ``coalesce``. The
whole table is annotated in one pass (no rescan per rule), and callers
split valid from rejected rows with :func:`keep_where` on that struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..execution import lookup_side
from ..functions.text import strip_whitespace
from ..spec import TEXT, ColumnSpec, RangeRule, TableSpec

SCHEMA_ERROR = "schema_error"
RANGE_ERROR = "range_error"
TYPED = "typed"

_SCHEMA_ERROR_TYPE = "struct<coluna:string,tipo_erro:string,valor_encontrado:string>"
_RANGE_ERROR_TYPE = "struct<coluna:string,tipo_erro:string,valor:double>"

# The JVM interprets methods of more than 8000 bytes instead of compiling them.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_BYTES = 8000


def first_failure(cases: Sequence[tuple[Column, Column]], null_type: str) -> Column:
    """The payload of the first case whose condition is true, else null."""
    if not cases:
        return F.lit(None).cast(null_type)
    return F.coalesce(*[F.when(cond, payload) for cond, payload in cases])


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Declared columns absent from ``df``, in declaration order."""
    present = set(df.columns)
    return [c for c in spec.column_names if c not in present]


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Annotate raw text rows with their typed values and first schema failure.

    Adds ``typed`` (a struct of the declared columns in their Spark types)
    and ``schema_error`` (``coluna``, ``tipo_erro``, ``valor_encontrado``),
    null for rows that pass. The first declared column that fails is charged:
    ``NOT_NULL_VIOLATION`` if its value is missing, otherwise
    ``TYPE_CAST_ERROR``. A declared column absent from the table is typed as
    null and not checked per row; :func:`missing_columns` reports it.

    The work is split into two projections (parse, then the failure struct)
    so that each value is parsed once; the optimizer does not merge projections
    that would repeat such work. Nearly all text has no white space around it,
    so it is parsed as it is, and only what fails is stripped and tried again.
    """
    _compile_large_steps(df.sparkSession)
    absent = set(missing_columns(df, spec))
    checked = [c for c in spec.columns if c.name not in absent]
    numbers = [c for c in checked if c.kind != TEXT]
    parsed = df.withColumns({f"_t_{c.name}": _parsed(c).cast(c.spark_type) for c in numbers})
    values = {c.name: F.col(f"_t_{c.name}") for c in numbers}
    cases: list[tuple[Column, Column]] = []
    for c in checked:
        raw = F.col(c.name)
        missing = c.missing(raw, strip_whitespace(raw))
        # Missing values don't parse, so only what failed to parse is tested; text always parses.
        failed = values[c.name].isNull() if c.name in values else missing
        error = F.when(missing, F.lit("NOT_NULL_VIOLATION")).otherwise(F.lit("TYPE_CAST_ERROR"))
        cases.append((failed, _schema_error(c.name, error, raw.cast("string"))))
    typed = F.struct(*[
        F.lit(None).cast(c.spark_type).alias(c.name) if c.name in absent
        else values.get(c.name, F.col(c.name).cast(c.spark_type)).alias(c.name)
        for c in spec.columns
    ])
    return parsed.withColumns({
        TYPED: typed,
        SCHEMA_ERROR: first_failure(cases, _SCHEMA_ERROR_TYPE),
    }).drop(*[f"_t_{name}" for name in values])


def _parsed(column: ColumnSpec) -> Column:
    raw = F.col(column.name)
    return F.coalesce(column.parse(raw, raw), column.parse(raw, strip_whitespace(raw)))


def _compile_large_steps(spark: SparkSession) -> None:
    """Let Spark split generated code that the JVM would not compile.

    Parsing a wide table in one step gives such code, which runs several times slower.
    The setting stays in the session, as the rows are computed after this call.
    """
    if int(spark.conf.get(_METHOD_LIMIT)) > _COMPILED_BYTES:
        spark.conf.set(_METHOD_LIMIT, _COMPILED_BYTES)


def _schema_error(column: str, error: Column, value: Column) -> Column:
    return F.struct(
        F.lit(column).alias("coluna"),
        error.alias("tipo_erro"),
        value.alias("valor_encontrado"),
    )


def keep_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``, in one pass.

    Each kept row becomes a one-element array that ``inline`` expands (a
    null array yields no row). A plain filter here would be pushed below
    the annotating projection with the whole parse inlined into it, so
    every value would be parsed twice.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def typed_rows(annotated: DataFrame, spec: TableSpec, passthrough: Sequence[str] = ()) -> DataFrame:
    """Rows passing schema enforcement, as typed declared columns plus passthrough columns."""
    return keep_where(
        annotated,
        F.col(SCHEMA_ERROR).isNull(),
        [*[F.col(f"{TYPED}.{c}").alias(c) for c in spec.column_names], *[F.col(c) for c in passthrough]],
    )


def schema_violations(annotated: DataFrame, table: str) -> DataFrame:
    """One log record per row rejected by schema enforcement."""
    return keep_where(annotated, F.col(SCHEMA_ERROR).isNotNull(), [
        F.lit(table).alias("tabela"),
        F.col(f"{SCHEMA_ERROR}.coluna").alias("coluna"),
        F.col(f"{SCHEMA_ERROR}.tipo_erro").alias("tipo_erro"),
        F.col(f"{SCHEMA_ERROR}.valor_encontrado").alias("valor_encontrado"),
    ])


def range_error(rules: Sequence[RangeRule], value_of=F.col) -> Column:
    """First broken range rule as ``coluna``, ``tipo_erro`` and the typed ``valor``.

    Rules are applied in order, a rule's minimum before its maximum; bounds
    pass unless the rule is exclusive.
    """
    cases: list[tuple[Column, Column]] = []
    for rule in rules:
        value = value_of(rule.column)
        for error, violated in rule.checks(value):
            cases.append((violated, F.struct(
                F.lit(rule.column).alias("coluna"),
                F.lit(error).alias("tipo_erro"),
                value.cast("double").alias("valor"),
            )))
    return first_failure(cases, _RANGE_ERROR_TYPE)


def flag_key_present(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    flag: str,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Add boolean ``flag``: does ``df[column]`` equal some ``parent[parent_column]``?

    A left join to the parent's distinct keys; a null key is never present.
    The key set is broadcast when its size is proven small, so a hot key in
    ``df`` causes no skewed shuffle.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    keys = lookup_side(keys) if max_broadcast_rows is None else lookup_side(keys, max_broadcast_rows)
    joined = df.join(keys, df[column] == keys["_parent_key"], "left").drop("_parent_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def duplicate_key_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Key values that occur more than once, with their number of occurrences.

    The count is a partial-then-final aggregation, so a key that carries a
    large share of rows is combined map-side before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("tabela"),
            F.lit(column).alias("coluna"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
        )
    )
