"""Declared schemas of the betting inputs.

Column names are the input interface: the ticket header table, the leg
(detail) table, the leg outcome feed and the promotion settings.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("id_ticket", T.StringType()),
        T.StructField("num_conto", T.StringType()),
        T.StructField("cf", T.StringType()),
        T.StructField("nome_commerciale", T.StringType()),
        T.StructField("num_eventi", T.IntegerType()),
        T.StructField("des_stato", T.StringType()),
        T.StructField("is_sistema", T.IntegerType()),
        T.StructField("data_ora_vend", T.StringType()),
        T.StructField("importo_pagato_eur", T.LongType()),
        T.StructField("importo_vincita_eur", T.LongType()),
    ]
)

LEG_SCHEMA = T.StructType(
    [
        T.StructField("id_ticket", T.StringType()),
        T.StructField("betradar_id", T.StringType()),
        T.StructField("des_sport", T.StringType()),
        T.StructField("manifestazione", T.StringType()),
        T.StructField("des_manif", T.StringType()),
        T.StructField("des_scom", T.StringType()),
        T.StructField("des_eve", T.StringType()),
        T.StructField("quota", T.LongType()),
        T.StructField("cod_stato_esito", T.StringType()),
        T.StructField("flg_live", T.IntegerType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("id_ticket", T.StringType()),
        T.StructField("betradar_id", T.StringType()),
        T.StructField("des_scom", T.StringType()),
        T.StructField("cod_stato_esito", T.StringType()),
        T.StructField("esito_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

_STR_LIST = T.ArrayType(T.StringType())

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("data_vendita_da", T.StringType()),
        T.StructField("is_sistema", T.IntegerType()),
        T.StructField("des_stato", T.StringType()),
        T.StructField("cf", T.StringType()),
        T.StructField("betradar_ids", _STR_LIST),
        T.StructField("num_eventi_min", T.IntegerType()),
        T.StructField("flg_live", T.IntegerType()),
        T.StructField("manifestazioni", _STR_LIST),
        T.StructField("sports", _STR_LIST),
        T.StructField("markets", _STR_LIST),
        T.StructField("excluded_outcome", T.StringType()),
        T.StructField("min_leg_odds", T.DoubleType()),
        T.StructField("min_ticket_odds", T.DoubleType()),
        T.StructField("stake_min", T.DoubleType()),
        T.StructField("stake_max", T.DoubleType()),
    ]
)

PAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("payout_id", T.LongType()),
        T.StructField("id_ticket", T.StringType()),
        T.StructField("importo_liquidato_eur", T.LongType()),
        T.StructField("paid_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "tickets": TICKET_SCHEMA,
    "ticket_legs": LEG_SCHEMA,
    "leg_results": RESULT_SCHEMA,
    "campaign_settings": SETTINGS_SCHEMA,
    "payouts": PAYOUT_SCHEMA,
}

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]
LEG_COLUMNS = [f.name for f in LEG_SCHEMA.fields]
