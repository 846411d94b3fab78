"""Monitoring of the contract feed itself: timeliness, re-sent records and
the quality of each delivered file.

Senders deliver a month's records within about three weeks after it closes;
some arrive months later, and some contracts are re-sent with a new balance.
These jobs make both visible, and trace rejections to the file they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..execution import lookup_side, materialize

# Days after a month closes within which its records count as on time.
ON_TIME_DAYS = 21


def late_arrivals(silver_fact: DataFrame, banks: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per bank and month: rows, rows received more than ``on_time_days``
    after the month's last day, their share, and the mean and largest delay
    in days."""
    bank = lookup_side(banks.select(F.col("dim_banks_id").alias("_id"), F.col("nome_oficial").alias("bank_name")))
    delay = F.datediff(F.to_date("received_at"), F.last_day("ano_mes"))
    late = delay > F.lit(on_time_days)
    return (
        silver_fact.join(bank, silver_fact["dim_banks_id"] == bank["_id"], "left")
        .where(F.col("bank_name").isNotNull() & F.col("ano_mes").isNotNull() & F.col("received_at").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("bank_name", "ano_mes")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
            F.avg("_delay").alias("mean_delay_days"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
        .orderBy("bank_name", "ano_mes")
    )


def latest_contract_state(silver_fact: DataFrame) -> DataFrame:
    """One row per contract and month: the record received last (ties by
    file name, then by every other column), with how many records the
    contract and month had. An aggregation, so each task combines its own
    versions before the shuffle."""
    order = ["received_at", "source_file", "outstanding_balance", "dpd", "risk_score", "financed_amount",
             "units", "delinquent_amount_30p", "product_id", "location_id", "dim_banks_id"]
    latest = F.max(F.struct(*[F.col(c) for c in order]))
    return (
        silver_fact.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id", "ano_mes")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("versions"))
        .select(
            "contract_id", "ano_mes",
            *[F.col(f"_latest.{c}").alias(c) for c in (
                "product_id", "location_id", "units", "financed_amount", "outstanding_balance", "dpd",
                "delinquent_amount_30p", "risk_score", "received_at", "source_file", "dim_banks_id",
            )],
            "versions",
        )
    )


def file_rejection_rates(fact_annotated: DataFrame) -> DataFrame:
    """Per delivered file: rows read, rejected at each stage, kept, and the
    percentage rejected. ``fact_annotated`` carries each raw row's stage."""
    stage = F.col("stage")
    rows = F.count(F.lit(1))
    return (
        fact_annotated.groupBy("source_file")
        .agg(
            rows.alias("rows_in"),
            F.count_if(stage == "schema").alias("rejected_schema"),
            F.count_if(stage == "range").alias("rejected_range"),
            F.count_if(stage == "key").alias("rejected_key"),
            F.count_if(stage.isNull()).alias("rows_out"),
            (F.count_if(stage.isNotNull()) * F.lit(100.0) / rows).alias("rejected_pct"),
        )
        .orderBy("source_file")
    )


def quality_alerts(annotated: DataFrame, months: int = 12, fewest: int = 6, deviations: float = 3.0) -> DataFrame:
    """Monthly rejection rate of every kind of error, with an alert when one jumps.

    One row for each month in which records arrived and each column and error that ever
    rejected one. A rate is compared with its mean over the calendar months before, as far as
    records arrived in them: an alert lies more than three standard deviations above. With
    fewer than six such months there is no usual rate and no alert.
    """
    counts = materialize(
        annotated.groupBy(F.trunc("received_at", "month").alias("received_month"), "coluna", "tipo_erro")
        .agg(F.count(F.lit(1)).alias("n")),
        "monthly-errors",
    )
    received = counts.groupBy("received_month").agg(F.sum("n").alias("received"))
    # One row: a table has a few dozen kinds of errors at most.
    kinds = counts.where("tipo_erro is not null").agg(F.collect_set(F.struct("coluna", "tipo_erro")).alias("kinds"))
    every = received.crossJoin(F.broadcast(kinds)).select("received_month", "received", F.inline("kinds"))
    rates = every.join(counts, ["received_month", "coluna", "tipo_erro"], "left").select(
        "received_month", "coluna", "tipo_erro", "received", F.coalesce("n", F.lit(0)).cast("bigint").alias("rejected")
    ).withColumns({
        "rejection_rate": 100 * F.col("rejected") / F.col("received"),
        "_month": F.year("received_month") * 12 + F.month("received_month"),
    })
    before = Window.partitionBy("coluna", "tipo_erro").orderBy("_month").rangeBetween(-months, -1)
    rate = F.col("rejection_rate")
    judged = rates.withColumns({
        "usual_rate": F.when(F.count(rate).over(before) >= fewest, F.avg(rate).over(before)),
        "_spread": F.stddev_samp(rate).over(before),
    })
    limit = F.round(F.col("usual_rate") + deviations * F.col("_spread"), 9)
    return judged.select(
        "received_month", "coluna", "tipo_erro", "received", "rejected", "rejection_rate", "usual_rate",
        F.coalesce(F.round(rate, 9) > limit, F.lit(False)).alias("alert"),
    )
