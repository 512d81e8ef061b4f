"""Reading the betting tables.

Every reader checks that the required columns exist (failing with their
names), then projects and casts to the declared schema. The cast is a no-op
when the stored types already match, so column pruning and filter pushdown
still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedina.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the promotions need."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, table: str, required: Sequence[str]) -> None:
    """Fail, naming every missing column; inspects the schema only and runs no job."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)


def require_all(tables: dict[str, DataFrame]) -> None:
    """Fail, naming the missing columns of every table that lacks some."""
    lacking = {name: [c for c in SCHEMAS[name].fieldNames() if c not in set(df.columns)] for name, df in tables.items()}
    lacking = {name: missing for name, missing in lacking.items() if missing}
    if len(lacking) == 1:
        raise MissingColumnsError(*next(iter(lacking.items())))
    if lacking:
        raise MissingColumnsError(" and ".join(lacking), [f"{name}.{c}" for name, missing in lacking.items() for c in missing])


def _readable(c: Column, have: T.DataType, want: T.DataType) -> Column:
    """``c`` as ``want``, null where it can't be read; text such as ``"12.0"`` counts as the whole number 12."""
    if isinstance(have, T.StringType) and isinstance(want, T.IntegralType):
        c = F.trim(c).try_cast("decimal(38,10)")
    return c.try_cast(want)


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Validate and cast ``df`` to the declared schema of ``table``."""
    schema = schema or SCHEMAS[table]
    require_columns(df, table, [f.name for f in schema.fields])
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = _readable(c, df.schema[f.name].dataType, f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (one file or a folder of them) with the declared schema of ``name``."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


@dataclass(frozen=True)
class BettingTables:
    """The inputs of a promotion run, as lazily read DataFrames."""

    tickets: DataFrame
    legs: DataFrame

    @classmethod
    def from_frames(cls, tickets: DataFrame, legs: DataFrame) -> "BettingTables":
        """Tables from any source, such as :func:`read_jdbc`, brought to the declared schemas."""
        require_all({"tickets": tickets, "ticket_legs": legs})
        return cls(tickets=conform(tickets, "tickets"), legs=conform(legs, "ticket_legs"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BettingTables":
        return cls(
            tickets=read_table(spark, folder, "tickets"),
            legs=read_table(spark, folder, "ticket_legs"),
        )


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets")


def read_legs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticket_legs")


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leg_results")


def read_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_settings")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a ticket or leg table from a database in parallel, one task per predicate.

    ``predicates`` split the table into disjoint slices (for example one
    sale-day range each) so that no single connection carries the table.
    :meth:`BettingTables.from_frames` brings tickets and legs read this way to
    their declared schemas, after which every promotion runs on them.
    """
    if not predicates:
        raise ValueError("give at least one predicate so the read is split across tasks")
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})
