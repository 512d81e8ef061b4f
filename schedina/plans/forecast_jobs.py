"""Forecasting who will take part in a promotion."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions.timefmt import ntz_literal, parse_cutoff
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.plans import campaigns as C
from schedina.plans.campaign_jobs import ACCUMULATOR
from schedina.plans.settings import AccumulatorSettings
from schedina.sources.storage import materialised
from schedina.sources.tables import BettingTables

PERIOD = dt.timedelta(days=30)
HABITS = ["tickets", "long_tickets", "fitting_tickets", "accounts"]


def ticket_history(tables: BettingTables, s: AccumulatorSettings) -> DataFrame:
    """``cf, sold_at, num_conto, long, fits`` of tickets sold before the promotion; ``fits`` if one would have qualified."""
    begins = ntz_literal(parse_cutoff(s.cutoff))
    heads = header_view(distinct_headers(tables.tickets)).where((F.col("sold_at") < begins) & (F.col("cf") != ""))
    fitting = C.accumulator(tables, replace(s, cutoff="1900-01-01 00:00:00")).qualified.select(KEY, F.lit(True).alias("fits"))
    is_long = F.coalesce((F.col("num_eventi") >= s.num_eventi_min) & (F.col("is_sistema") == 0), F.lit(False))
    return heads.join(fitting, KEY, "left").select(
        F.upper("cf").alias("cf"), "sold_at", "num_conto", is_long.alias("long"), F.coalesce("fits", F.lit(False)).alias("fits")
    )


def habits(history: DataFrame, until: dt.datetime) -> DataFrame:
    """What each customer with a ticket before ``until`` played in the period before it."""
    recent = F.col("sold_at") >= ntz_literal(until - PERIOD)
    amounts = [F.count_if(recent), F.count_if(recent & F.col("long")), F.count_if(recent & F.col("fits")), F.count_distinct(F.when(recent, F.col("num_conto")))]
    known = history.where(F.col("sold_at") < ntz_literal(until)).groupBy("cf").agg(*[a.alias(h) for a, h in zip(amounts, HABITS)])
    return VectorAssembler(inputCols=HABITS, outputCol="features").transform(known.select("cf", *[F.log1p(h).alias(h) for h in HABITS]))


def take_up_scores(tables: BettingTables, s: AccumulatorSettings) -> DataFrame:
    """``cf, score`` for every customer with a ticket before the promotion begins.

    The model learns how one period's habits led to fitting tickets in the next,
    both before the promotion, and then looks at the habits right before it. Without
    an earlier period to learn from, the score is the share of fitting tickets.
    """
    begins = parse_cutoff(s.cutoff)
    history = materialised(ticket_history(tables, s), "ticket-history")
    took_part = history.where(F.col("fits") & (F.col("sold_at") >= ntz_literal(begins - PERIOD))).select("cf").distinct()
    examples = habits(history, begins - PERIOD).join(took_part.withColumn("label", F.lit(1.0)), "cf", "left").fillna(0.0, ["label"])
    now = habits(history, begins)
    if examples.select("label").distinct().count() < 2:
        fitting = F.expm1("fitting_tickets") / F.greatest(F.expm1("tickets"), F.lit(1.0))
        return now.select("cf", F.least(fitting, F.lit(1.0)).alias("score"))
    model = LogisticRegression(regParam=0.01).fit(examples)
    return model.transform(now).select("cf", vector_to_array("probability")[1].alias("score"))


def promotion_take_up_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each known customer is to take part in the accumulator promotion, judged before it begins."""
    return take_up_scores(BettingTables.load(spark, folder), ACCUMULATOR)
