"""Per-ticket measures over all legs of a ticket.

Each function returns an aggregate ``Column`` over :func:`prepared_legs`
rows. A campaign gathers the measures its rules need and computes them in a
single ``groupBy(ticket_key).agg(...)``, so the leg table is aggregated
once however many rules are switched on. Everything is built in:
``count_if``/``min``/``max``/``bit_or`` aggregate partially map-side;
``collect_set`` is used only for per-ticket distinct values (copies
collapse). Combined odds, an order-dependent product, come from their own
pass over the sorted odds (:func:`combined_odds_table`) joined on the ticket key.

Every measure takes an optional ``where``: a leg predicate restricting the
measure to some legs (for example the legs a single-leg promotion
considers). Several promotions with different leg filters can so share one
aggregation instead of each filtering and shuffling the legs again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedina.functions import round_half_up_3
from schedina.operators.headers import KEY


def _v(c: str | Column, where: Column | None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col if where is None else F.when(where, col)


def _if(cond: Column, where: Column | None) -> Column:
    return F.count_if(cond if where is None else (where & cond))


def n_legs(where: Column | None = None) -> Column:
    return F.count(F.lit(1)) if where is None else F.count_if(where)


def count_outcome(code: str, where: Column | None = None) -> Column:
    return _if(F.col("outcome") == F.lit(code), where)


def min_odds(where: Column | None = None) -> Column:
    return F.min(_v("odds", where))


def combined_odds_table(prepared: DataFrame, key: str = KEY, where: Column | None = None,
                        name: str = "quota_ticket") -> DataFrame:
    """Per ticket: product of leg odds in ascending order, rounded half up to 3 decimals; NULL if any odds are NULL.

    Nearly every leg has a (ticket, odds) pair of its own, so combining them
    before the shuffle would only fill a task's memory with the legs of its
    input split. The legs are sorted within the shuffled parts instead, and
    multiplied one by one from there, which gives the exact left-to-right
    product. The join on the ticket needs no further exchange or sort.
    """
    legs = prepared if where is None else prepared.where(where)
    ascending = Window.partitionBy(key).orderBy(F.col("odds").asc_nulls_first())
    all_legs = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    product = F.product("odds").over(all_legs)
    lowest = legs.select(key, "odds", F.row_number().over(ascending).alias("_n"), product.alias("_product")).where("_n = 1")
    # NULL sorts first, so the lowest odds tell whether any are missing.
    return lowest.select(key, round_half_up_3(F.when(F.col("odds").isNotNull(), F.col("_product"))).alias(name))


def count_in(column: str, values: Sequence[str], where: Column | None = None) -> Column:
    return _if(F.col(column).isin(list(values)), where) if values else F.lit(0).cast("bigint")


def count_not_in(column: str, values: Sequence[str], where: Column | None = None) -> Column:
    if not values:
        return n_legs(where)
    return _if(~F.col(column).isin(list(values)), where)


MASK_BITS = 62


def event_set_masks(event_ids: Sequence[str], where: Column | None = None) -> list[Column]:
    """One mask for each 62 listed events; bit ``i`` is set when some leg carries the mask's i-th event."""
    return [_event_mask(event_ids[i : i + MASK_BITS], where) for i in range(0, len(event_ids), MASK_BITS)]


def _event_mask(event_ids: Sequence[str], where: Column | None) -> Column:
    pos = F.array_position(F.array(*[F.lit(e) for e in event_ids]), F.col("bid"))
    bit = F.when(pos > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), (pos - 1).cast("int")))
    return F.coalesce(F.bit_or(_v(bit, where)), F.lit(0).cast("bigint"))


def distinct_events() -> Column:
    """Distinct non-blank event ids of the ticket (a per-ticket set, so no row expansion)."""
    return F.size(F.collect_set(F.nullif(F.col("bid"), F.lit("")))).cast("bigint")


def distinct_markets() -> Column:
    return F.size(F.collect_set(F.col("market"))).cast("bigint")


def market_numbers(markets: Sequence[str], where: Column | None = None) -> tuple[Column, Column]:
    """Lowest and highest number of the legs' markets in ``markets``, from 1; an unlisted market is 0.

    Numbers have a fixed width, so the legs need no sort to be aggregated by them, as names would.
    """
    number = F.array_position(F.array(*[F.lit(m) for m in markets]).cast("array<string>"), F.col("market"))
    return F.min(_v(number, where)), F.max(_v(number, where))


def max_market(where: Column | None = None) -> Column:
    return F.max(_v("market", where))


def competition_list(where: Column | None = None) -> Column:
    """Distinct non-blank competitions, comma-joined in ascending order; '' when none."""
    return F.array_join(F.array_sort(F.collect_set(_v(F.nullif(F.col("comp"), F.lit("")), where))), ",")


def first_leg(with_competition: bool = False, where: Column | None = None) -> Column:
    """The smallest leg by (competition,) event id, market, odds with NULL odds last.

    Returned as a struct holding that leg's market, odds and live flag.
    """
    keys = [F.col("comp")] if with_competition else []
    keys += [F.col("bid"), F.col("market"), F.col("quota").isNull(), F.col("quota")]
    payload = [
        F.col("market").alias("mercato"),
        F.col("odds").alias("quota_evento"),
        F.col("flg_live").alias("flg_live"),
    ]
    names = [f"_k{i}" for i in range(len(keys))]
    return F.min(_v(F.struct(*[k.alias(n) for k, n in zip(keys, names)], *payload), where))


def profile(prepared: DataFrame, measures: dict[str, Column], key: str = KEY) -> DataFrame:
    """One row per ``key`` (default the cleaned ticket id) with the given named aggregate measures."""
    return prepared.groupBy(key).agg(*[m.alias(name) for name, m in measures.items()])
