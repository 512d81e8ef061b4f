"""Mixing documents of several sources to target weights.

Each source gets a target size, which makes a number of copies for each of its
documents, such as 1.3. Whether a document is taken once or twice is decided by
pivotal rounding: two documents exchange the mass of their fractions, in words,
at random until one of them is whole, and the other goes on to the next. The
source's size stays what it was, up to the last document, and each document's
expected number of copies is kept.

Documents are paired within small hash buckets. What each bucket leaves over,
one document at most, is paired again in fewer buckets until one is left for a
source; a large source spreads over many buckets and needs a few more levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import materialised

#: weights of the sources in code-point order, repeating
WEIGHTS = (3, 1, 2)
#: size of the mix against all documents, and the most copies of a source
TOTAL, MOST = 1.5, 2.0
BUCKET = 64
#: sources up to this number are sent to every task
FEW_SOURCES = 10_000

WORDS = r"[^\x20\x09-\x0D]+"
_ITEM = "struct<id:bigint,words:double,part:double>"


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that only depends on ``of``."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """``sizes`` (``source, source_size``) with each source's ``target``.

    Sources share ``total`` times all sizes by weight. None gets more than
    ``most`` times its own size; what is above goes to the others by weight.
    Filling the sources in the order in which they become full gives the shares
    in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    s = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    s = s.withColumn("_cap", F.col("source_size") * F.lit(most))
    whole, filled = Window.partitionBy(), Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    budget = F.sum("source_size").over(whole) * F.lit(total)
    before = F.coalesce(F.sum("_cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_w").over(filled.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("_full", F.col("_cap") / F.col("_w") <= (budget - before) / rest)
    left = budget - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(whole)
    share = left * F.col("_w") / F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(whole)
    return s.withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(share)).drop("_w", "_cap", "_full")


def _pair(state: Column, item: Column) -> Column:
    """One step of pivotal rounding: ``item`` meets the document left over so far."""
    a, b = state["open"], item
    up = F.least(a["words"] * (1 - a["part"]), b["words"] * b["part"])  # a grows, b shrinks
    down = F.least(a["words"] * a["part"], b["words"] * (1 - b["part"]))
    grows = _chance(a["id"], b["id"]) * (up + down) < down
    a_done = F.when(grows, a["words"] * (1 - a["part"]) <= up).otherwise(a["words"] * a["part"] <= down)
    moved = F.when(grows, up).otherwise(-down)
    settled = F.struct(F.when(a_done, a["id"]).otherwise(b["id"]).alias("id"), (a_done == grows).cast("int").alias("extra"))
    a_left = F.struct(a["id"].alias("id"), a["words"].alias("words"), (a["part"] + moved / a["words"]).alias("part"))
    b_left = F.struct(b["id"].alias("id"), b["words"].alias("words"), (b["part"] - moved / b["words"]).alias("part"))
    met = F.struct(F.when(a_done, b_left).otherwise(a_left).alias("open"), F.array_append(state["done"], settled).alias("done"))
    return F.when(a.isNull(), F.struct(b.alias("open"), state["done"].alias("done"))).otherwise(met)


def round_parts(items: DataFrame) -> DataFrame:
    """``id, extra`` (0 or 1) for ``items`` of ``source, id, words, part, buckets``.

    ``part`` is the fraction to be rounded, ``words`` is above 0, and ids are
    distinct. ``buckets`` is how many buckets the source's items fill.
    """
    start = F.struct(F.lit(None).cast(_ITEM).alias("open"), F.array().cast("array<struct<id:bigint,extra:int>>").alias("done"))
    decided, level = None, 0
    while True:
        bucket = F.pmod(F.xxhash64("id", F.lit(level)), F.col("buckets"))
        met = F.array_sort(F.collect_list(F.struct("id", "words", "part")))
        level_table = materialised(
            items.groupBy("source", "buckets", bucket.alias("bucket"))
            .agg(F.aggregate(met, start, _pair).alias("out"))
            .select("source", "buckets", "out.*"),
            "mixing",
        )
        done = level_table.select(F.inline("done"))
        decided = done if decided is None else decided.unionByName(done)
        last = F.col("buckets") <= 1
        rest = level_table.where(last).select("open.id", (_chance(F.col("open.id")) < F.col("open.part")).cast("int").alias("extra"))
        decided = decided.unionByName(rest)
        more = level_table.where(~last)
        if more.isEmpty():
            return decided
        items = more.select("source", "open.*", F.ceil(F.col("buckets") / BUCKET).alias("buckets"))
        level += 1


def _row_id(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["source"], docs["text"])


def copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    Returns for every row of ``docs``: ``row_id`` (a hash of id, source and
    text), ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` and ``copies``. Null is a source of its own. Repeated rows are
    rounded together and get the same number of copies. Documents without words
    count for nothing and get the whole part of their copies. Other columns are
    ignored. Running again gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = materialised(docs.select(_row_id(docs).alias("row_id"), "doc_id", "source", size.alias("size")), "mixing")
    items = rows.groupBy("source", "row_id").agg(F.sum("size").alias("words"))
    totals = items.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("row_id").alias("_n"))
    sources = materialised(source_targets(totals), "mixing")
    if sources.count() <= FEW_SOURCES:
        sources = F.broadcast(sources)
    sources = sources.withColumnRenamed("source", "_source")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    same = F.col("source").eqNullSafe(F.col("_source"))
    parts = (
        items.where("words > 0")
        .join(sources, same)
        .select(
            "source",
            F.col("row_id").alias("id"),
            F.col("words").cast("double").alias("words"),
            (each - F.floor(each)).alias("part"),
            F.ceil(F.col("_n") / BUCKET).alias("buckets"),
        )
        .where("part > 0")
    )
    return (
        rows.join(round_parts(parts).withColumnRenamed("id", "row_id"), "row_id", "left")
        .join(sources, same)
        .select(
            "row_id", "doc_id", "size", "source_size", "target",
            (F.floor(each) + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"),
        )
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = copies(docs).where("copies > 0").select("row_id", F.col("copies").alias("_copies")).distinct()
    keyed = docs.withColumn("_row", _row_id(docs))
    times = F.explode(F.array_repeat(F.lit(0), taken["_copies"]))
    return keyed.join(taken, keyed["_row"] == taken["row_id"]).withColumn("_time", times).select(*[keyed[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes from each, with sources weighing 3, 1, 2 in turn."""
    return copies(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
