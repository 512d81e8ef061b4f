"""Business analytics over tickets and legs: exposure, turnover, customers and outcome rates.

Approximate jobs use Spark's sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles) so their cost per group stays fixed however
large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import clean, norm
from schedina.operators import profile as P
from schedina.operators.graph import account_components
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.operators.legs import prepared_legs
from schedina.plans.sqlparts import HEADERS, LEGS
from schedina.sources.tables import BettingTables, read_legs, read_tickets


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return header_view(distinct_headers(read_tickets(spark, folder)))


# ---------------------------------------------------------------- customers and accounts


def multi_account_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers (case and padding ignored) holding two or more gaming accounts.

    Distinct (customer, account) pairs are formed first, so the per-customer
    account list is bounded by that customer's accounts, not its tickets.
    """
    h = _headers(spark, folder).select(F.upper("cf").alias("cf"), "num_conto", "id_ticket").where(
        (F.col("cf") != "") & (F.col("num_conto") != "")
    )
    pairs = h.groupBy("cf", "num_conto").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("cf")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.sum("n").cast("bigint").alias("n_tickets"),
            F.array_join(F.array_sort(F.collect_list("num_conto")), ",").alias("accounts"),
        )
        .where(F.col("n_accounts") >= 2)
    )


MULTI_ACCOUNT_CUSTOMERS_SQL = f"""WITH {HEADERS}
SELECT upper(c_cf) AS cf, count(DISTINCT c_num_conto) AS n_accounts, count(DISTINCT k) AS n_tickets,
       string_agg(DISTINCT c_num_conto, ',' ORDER BY c_num_conto) AS accounts
FROM h WHERE c_cf <> '' AND c_num_conto <> '' GROUP BY 1 HAVING count(DISTINCT c_num_conto) >= 2"""


def customer_ticket_lookup(spark: SparkSession, folder: str, customer: str | None = None) -> DataFrame:
    """All tickets of one customer code, matched ignoring case and padding.

    Without an explicit code the job looks up the customer with the most
    tickets (ties to the smaller code), found by one aggregation and joined
    back as a single row, so nothing but one code ever reaches the driver.
    """
    h = _headers(spark, folder).withColumn("_c", F.upper("cf"))
    if customer is not None:
        p = customer.strip().upper()
        hit = h.where(F.lit(p != "") & (F.col("_c") == F.lit(p)))
    else:
        busiest = (
            h.where(F.col("_c") != "")
            .groupBy("_c")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("_c").alias("c"))).alias("top"))
            .select(F.col("top.c").alias("_c"))
        )
        hit = h.join(F.broadcast(busiest), "_c")
    return hit.select("id_ticket", "num_conto", "nome_commerciale", "sold_at", "importo_giocato")


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Gaming accounts grouped transitively through shared customer codes.

    Every header row with a non-blank account and customer links them; the
    groups are the connected components of that graph.
    """
    t = read_tickets(spark, folder).select(clean("num_conto").alias("account"), norm("cf").alias("customer"))
    accounts = t.where(F.col("account") != "").select("account")
    edges = t.where((F.col("account") != "") & (F.col("customer") != ""))
    comp = account_components(spark, edges, accounts)
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    customers = (
        edges.select("account", "customer").distinct().join(comp, "account")
        .groupBy("group_id").agg(F.count_distinct("customer").alias("n_customers"))
    )
    return (
        comp.join(sizes, "group_id")
        .join(customers, "group_id", "left")
        .select(
            F.col("account").alias("num_conto"),
            "group_id",
            "n_accounts",
            F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        )
    )


# ---------------------------------------------------------------- exposure and turnover


def event_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per sporting event: legs, distinct tickets, stake of those tickets and open legs.

    Legs first meet their ticket's stake on the ticket key; then one row per
    (event, ticket) carries the ticket's stake once, so a ticket holding an
    event twice adds its stake once. The (event, ticket) step spreads a hot
    event over many tasks before the per-event sums combine map-side.
    """
    t = BettingTables.load(spark, folder)
    heads = header_view(distinct_headers(t.tickets)).select(KEY, "importo_giocato")
    legs = prepared_legs(t.legs).where(F.col("bid") != "").select(KEY, "bid", "outcome")
    per_ticket = (
        legs.join(heads, KEY)
        .groupBy("bid", KEY)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("outcome") == "OP").alias("op"),
            F.first("importo_giocato").alias("stake"),
        )
    )
    return per_ticket.groupBy(F.col("bid").alias("betradar_id")).agg(
        F.sum("n").cast("bigint").alias("n_legs"),
        F.count(F.lit(1)).alias("n_tickets"),
        F.coalesce(F.sum("stake"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
        F.sum("op").cast("bigint").alias("open_legs"),
    )


EVENT_EXPOSURE_SQL = f"""WITH {HEADERS}, {LEGS},
j AS (SELECT l.bid, l.k, l.outcome, h.stake FROM l JOIN h ON h.k = l.k WHERE l.bid <> ''),
pt AS (SELECT bid, k, count(*) AS n, count(*) FILTER (WHERE outcome = 'OP') AS op, any_value(stake) AS stake
       FROM j GROUP BY bid, k)
SELECT bid AS betradar_id, sum(n) AS n_legs, count(*) AS n_tickets,
       CAST(coalesce(sum(stake), 0) AS DECIMAL(28,2)) AS stake_eur, sum(op) AS open_legs
FROM pt GROUP BY bid"""


def outlet_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and sale day: tickets, accounts, stake and potential win."""
    h = _headers(spark, folder).where(F.col("sold_at").isNotNull())
    return h.groupBy(F.col("nome_commerciale").alias("outlet"), F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_distinct("num_conto").alias("n_accounts"),
        F.coalesce(F.sum("importo_giocato"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
        F.coalesce(F.sum("importo_vincita_potenziale"), F.lit(0)).cast("decimal(28,2)").alias("win_eur"),
    )


OUTLET_DAILY_TURNOVER_SQL = f"""WITH {HEADERS}
SELECT c_outlet AS outlet, CAST(sold_at AS DATE) AS sale_date, count(*) AS n_tickets,
       count(DISTINCT c_num_conto) AS n_accounts, CAST(coalesce(sum(stake), 0) AS DECIMAL(28,2)) AS stake_eur,
       CAST(coalesce(sum(win), 0) AS DECIMAL(28,2)) AS win_eur
FROM h WHERE sold_at IS NOT NULL GROUP BY 1, 2"""


def competition_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per competition: leg rows, won and lost legs and the share won among settled ones."""
    legs = prepared_legs(read_legs(spark, folder)).where(F.col("comp") != "")
    agg = legs.groupBy(F.col("comp").alias("manifestazione")).agg(
        F.count(F.lit(1)).alias("n_legs"),
        P.count_outcome("WI").alias("n_won"),
        P.count_outcome("LO").alias("n_lost"),
    )
    settled = F.col("n_won") + F.col("n_lost")
    return agg.withColumn(
        "win_rate", F.when(settled > 0, F.col("n_won").cast("double") / settled.cast("double"))
    )


COMPETITION_OUTCOME_RATES_SQL = f"""WITH {LEGS}
SELECT comp AS manifestazione, count(*) AS n_legs, count(*) FILTER (WHERE outcome = 'WI') AS n_won,
       count(*) FILTER (WHERE outcome = 'LO') AS n_lost,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('WI', 'LO')) > 0
            THEN CAST(count(*) FILTER (WHERE outcome = 'WI') AS DOUBLE)
                 / count(*) FILTER (WHERE outcome IN ('WI', 'LO')) END AS win_rate
FROM l WHERE comp <> '' GROUP BY comp"""


# ---------------------------------------------------------------- approximate summaries


def approx_customers_per_outlet(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per outlet (HyperLogLog++, about 1% relative error)."""
    t = read_tickets(spark, folder)
    return t.groupBy(clean("nome_commerciale").alias("outlet")).agg(
        F.approx_count_distinct(F.nullif(norm("cf"), F.lit("")), rsd).cast("double").alias("approx_customers")
    )


def approx_stake_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile stake per outlet (rank error about n / accuracy)."""
    h = _headers(spark, folder).where(F.col("importo_giocato").isNotNull())
    q = F.percentile_approx(F.col("importo_giocato").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        h.groupBy(F.col("nome_commerciale").alias("outlet"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("outlet", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_hot_events(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most-bet events with their leg counts.

    Counts per event combine map-side (one partial row per event per task),
    so they are exact at the cost of an approximate one; the top k is taken
    with a bounded per-partition top-k, never a global sort of all events.
    """
    legs = read_legs(spark, folder).select(clean("betradar_id").alias("betradar_id")).where(
        F.col("betradar_id") != ""
    )
    counts = legs.groupBy("betradar_id").agg(F.count(F.lit(1)).cast("double").alias("approx_legs"))
    return counts.orderBy(F.desc("approx_legs"), F.asc("betradar_id")).limit(k)
