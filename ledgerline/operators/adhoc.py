"""Ad-hoc SQL over the semantic view, behind a keyword screen.

The screen admits text that, lower-cased and stripped of surrounding
Unicode white space, starts with ``select`` and contains none of the banned
words as a whole word (not preceded or followed by a letter, digit or
underscore) anywhere, string literals and comments included. It is a guard
against accidents, **not a security boundary**: a Spark ``SELECT`` can still
read files by path or call JVM methods through ``reflect``. Run it for
trusted analysts only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import reduce
from itertools import islice

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import UNICODE_WHITESPACE, strip_whitespace
from ..model import SEMANTIC_VIEW_NAME

# Words that refuse a request, in the order they are reported.
BANNED_WORDS = (
    "insert", "update", "delete", "drop", "create", "alter", "truncate",
    "attach", "detach", "copy", "pragma", "export", "import", "with", "join",
)

_WORD_CHAR = r"[\p{L}\p{N}_]"


def _word_pattern(word: str) -> str:
    return rf"(?<!{_WORD_CHAR}){word}(?!{_WORD_CHAR})"


def refusal_reason(sql_text: Column) -> Column:
    """Null when the screen admits the text, otherwise why not: 'not_select'
    or the first banned word found (in ``BANNED_WORDS`` order)."""
    text = F.lower(strip_whitespace(sql_text))
    banned = F.coalesce(*[F.when(text.rlike(_word_pattern(w)), F.lit(w)) for w in BANNED_WORDS])
    return F.when(~text.startswith("select"), F.lit("not_select")).otherwise(banned)


def screen_sql_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``request_id``, ``accepted`` and ``reason``."""
    reason = refusal_reason(F.col("sql_text"))
    return requests.select(
        "request_id",
        F.coalesce(reason.isNull(), F.lit(False)).alias("accepted"),
        F.coalesce(reason, F.lit("not_select")).alias("reason"),
    ).select("request_id", "accepted", F.when(~F.col("accepted"), F.col("reason")).alias("reason"))


_PY_WORD = r"[^\W]"


def check_sql(text: str) -> str | None:
    """The screen for one text on the driver: None when admitted, else the
    reason. Same rule as :func:`refusal_reason`."""
    lowered = text.strip(UNICODE_WHITESPACE).lower()
    if not lowered.startswith("select"):
        return "not_select"
    for word in BANNED_WORDS:
        if re.search(rf"(?<!{_PY_WORD}){word}(?!{_PY_WORD})", lowered):
            return word
    return None


def adhoc_select(spark: SparkSession, sql_text: str) -> DataFrame:
    """Run one screened ``SELECT`` against the registered semantic view.

    Raises ``ValueError`` naming the reason when the screen refuses it.
    """
    reason = check_sql(sql_text)
    if reason is not None:
        raise ValueError(f"query refused by the SQL screen: {reason}")
    return spark.sql(sql_text)


RESULT_SCHEMA = "text_id bigint, row_position bigint, row_json string, error string"

# Spark keeps the printed plans of its last statements in the driver's memory.
_PLAN_TEXT = "spark.sql.maxPlanStringLength"
_PLAN_TEXT_CHARS = 10_000


def _planned(spark: SparkSession, text_id: int, text: str) -> DataFrame:
    """Plan one request's result as JSON rows with increasing positions, which keep
    the order of a sorted result; an analysis error becomes a row."""
    try:
        df = spark.sql(text)
        return df.select(
            F.lit(text_id).cast("bigint").alias("text_id"),
            F.monotonically_increasing_id().alias("row_position"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"),
            F.lit(None).cast("string").alias("error"),
        )
    except PySparkException as exc:
        return _failure(spark, text_id, exc)


def _failure(spark: SparkSession, text_id: int, exc: Exception) -> DataFrame:
    text = str(exc).strip() or type(exc).__name__
    return spark.range(1).select(
        F.lit(text_id).cast("bigint").alias("text_id"), F.lit(None).cast("bigint").alias("row_position"),
        F.lit(None).cast("string").alias("row_json"), F.lit(text).alias("error"),
    )


def run_admitted(
    spark: SparkSession,
    texts: Iterable[tuple[int, str]],
    results_path: str,
    batch_size: int = 16,
    concurrency: int = 8,
) -> None:
    """Run admitted texts and store their rows, or their error, under ``results_path``.

    Texts run in batches, each batch one Spark job over the union of its
    queries, written to its own sub-folder; up to ``concurrency`` batches run
    at once (one request's statements are small jobs that leave cores idle).
    A batch that fails at run time is split until the failing query is
    isolated. A batch is planned when its turn comes, so the driver holds the
    plans of the running batches only, however many texts there are.
    """
    def run(batch: list[tuple[int, str]], label: str) -> None:
        try:
            reduce(DataFrame.unionByName, [_planned(spark, *text) for text in batch]).write.parquet(f"{results_path}/part={label}")
        except PySparkException as exc:
            if len(batch) == 1:
                _failure(spark, batch[0][0], exc).write.parquet(f"{results_path}/part={label}e")
                return
            half = len(batch) // 2
            run(batch[:half], f"{label}a")
            run(batch[half:], f"{label}b")

    waiting, number, running = iter(texts), 0, set()
    before = spark.conf.get(_PLAN_TEXT)
    spark.conf.set(_PLAN_TEXT, _PLAN_TEXT_CHARS)
    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            while batch := list(islice(waiting, batch_size)):
                running.add(pool.submit(run, batch, str(number)))
                number += 1
                if len(running) >= concurrency:
                    done, running = wait(running, return_when=FIRST_COMPLETED)
                    for job in done:
                        job.result()
            for job in running:
                job.result()
    finally:
        spark.conf.set(_PLAN_TEXT, before)


def run_sql_requests(
    spark: SparkSession,
    requests: DataFrame,
    results_path: str,
    view: DataFrame,
    view_name: str = SEMANTIC_VIEW_NAME,
) -> DataFrame:
    """Screen each request, run each distinct admitted text once against the
    semantic view, and give every request its outcome.

    One row per result row of an admitted request that ran (``row_json``
    holds the row with its nulls, ``row_position`` its place in a sorted result), one row with ``error`` for an admitted request that
    failed, and one row for a refused request. Identical texts share one
    run. The request texts, not their results, pass through the driver, a part at a time.
    """
    view.createOrReplaceTempView(view_name)
    screened = requests.select("request_id", "sql_text").join(screen_sql_requests(requests), "request_id")
    keyed = screened.withColumn("text_id", F.when(F.col("accepted"), F.xxhash64("sql_text")))
    texts = keyed.where("accepted").select("text_id", "sql_text").distinct()
    run_admitted(spark, ((r["text_id"], r["sql_text"]) for r in texts.toLocalIterator()), results_path)
    try:
        results = spark.read.parquet(results_path).select("text_id", "row_position", "row_json", "error")
    except PySparkException:
        results = spark.createDataFrame([], RESULT_SCHEMA)
    status = F.when(~F.col("accepted"), "refused").when(F.col("error").isNotNull(), "error").otherwise("ok")
    return keyed.join(results, "text_id", "left").select(
        "request_id", "accepted", "reason", status.alias("status"), "error", "row_position", "row_json"
    )
