"""Column expressions shared by every job.

All helpers return ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation and never cross
into Python at run time.
"""

from schedina.functions.text import canon, clean, clean_list, norm, norm_list
from schedina.functions.timefmt import (
    SALE_TIME_FORMAT,
    is_sale_time_text,
    parse_cutoff,
    parse_sale_time,
)
from schedina.functions.money import (
    cents_to_eur,
    decimal_comma,
    leg_odds,
    round_half_up_3,
)

__all__ = [
    "SALE_TIME_FORMAT",
    "canon",
    "cents_to_eur",
    "clean",
    "clean_list",
    "decimal_comma",
    "is_sale_time_text",
    "leg_odds",
    "norm",
    "norm_list",
    "parse_cutoff",
    "parse_sale_time",
    "round_half_up_3",
]
