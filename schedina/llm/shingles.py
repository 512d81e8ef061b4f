"""Joining documents whose sets of word shingles are similar, without losing a link.

Equal sets are one node from the start. The rest takes three steps.

*Parts.* Two similar sets differ in few shingles. Spread over more parts than
that, some parts of both must be equal, so similar sets share at least ``need``
part signatures. Sets of about the same size are spread alike.

*Lists.* Signatures are inverted lists of the sets that hold them, and the
question is which sets meet in ``need`` lists. Long lists are set aside: a set
in fewer long lists than it needs must meet its partners in short ones too, and
short lists are merged by counting pairs. Sets that only meet in long lists
belong to large groups of near copies, and are linked along those lists. All
this gives clusters that hold every similar pair, and few others.

*Search.* Each cluster's whole sets are brought together once and searched for
links by the same scheme, now over lists of single shingles: the shortest are
merged, the long ones only probed for the sets found so far, and sets that
reach the required overlap are linked. A very large cluster is searched in
blocks that share some sets; what then isn't part of its main component is
searched again against every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.operators.graph import connected_components
from schedina.sources.storage import materialised, ship_package

#: lists of more sets are long; signatures that similar sets share at least, but for rare cases
LONG_LIST, EXTRA_PARTS = 32, 10
#: sets up to this many times as large as the smallest are spread over the same number of parts
CLASS_WIDTH = 1.6
#: sets, and shingles of them all, that are searched together; a cluster's blocks share a SHARED-th part of a block
BLOCK, BLOCK_SHINGLES, SHARED = 2000, 1_000_000, 20
#: tables of up to this many rows of a few numbers are sent to every task
FEW_ROWS = 2_000_000
#: texts described at a time; bounds a worker's memory
ROWS = 512

_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The batches in parts of up to ROWS rows, each after its first row's place in the batch."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield start, batch.iloc[start : start + ROWS]


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, letters A-Z in lower case."""
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string()).fill_null("")))
    words = pc.ascii_split_whitespace(lowered)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = hashed[coded.indices.to_numpy(zero_copy_only=False)]
    start = 0
    for text, n in zip(lowered, pc.list_value_length(words).to_numpy(zero_copy_only=False)):
        own, start = hashes[start : start + n], start + n
        if n == 1 and not text.as_py():
            yield np.array([], np.uint64)
            continue
        length = min(size, n)
        joined = np.full(n - length + 1, length, np.uint64)
        for i in range(length):
            joined = joined * _ODD[0] + own[i : n - length + 1 + i]
        yield np.unique(_mix(joined))


def _size_class(n: float) -> int:
    return math.ceil(math.log(n, CLASS_WIDTH) - 1e-9)


def _parts(size_class: int, percent: int) -> tuple[int, int]:
    """``(differ, parts)``: parts in which similar sets of a class can differ at most, and parts to spread them over.

    Parts that hold no shingle say nothing, so there are more of them by as many as are likely to stay empty.
    """
    differ = 2 * math.floor(CLASS_WIDTH**size_class + 1e-6) * (100 - percent) // (100 + percent)
    least = CLASS_WIDTH ** (size_class - 1) * percent / 100
    parts = differ + 1 + min(EXTRA_PARTS, differ + 1)
    return differ, parts + math.ceil(2 * parts * math.exp(-least / parts))


def part_signatures(shingles: np.ndarray, percent: int) -> list[tuple[int, int, np.ndarray]]:
    """``(size class, need, signatures)`` for the classes in which a partner as large or larger can be.

    Any set of similarity ``percent`` / 100 or more with that class in common
    shares at least ``need`` of the signatures. Where ``need`` is 0 or less the
    two may share none, and both then say so.
    """
    found, n = [], len(shingles)
    for c in range(_size_class(n), _size_class(max(n, n * 100 // percent)) + 1):
        differ, parts = _parts(c, percent)
        if not differ:
            continue  # only equal sets are similar
        part = (shingles % np.uint64(parts)).astype(np.int64)
        total = np.zeros(parts, np.uint64)
        np.add.at(total, part, _mix(shingles + np.uint64(c)))
        held = np.flatnonzero(np.bincount(part, minlength=parts))
        signatures = _mix(total[held] + _mix(held.astype(np.uint64) + np.uint64(c << 32)))
        found.append((c, len(held) - differ, signatures.view(np.int64)))
    return found


class Lists:
    """Inverted lists from shingles to the sets of one block that hold them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.owners = owner[order]
        self.shingles, self.starts, place = np.unique(values[order], return_index=True, return_inverse=True)
        self.ends = np.append(self.starts[1:], len(values))
        self.entries = place * len(sets) + self.owners  # in ascending order, for probing

    def similar(self, own: np.ndarray, percent: int) -> np.ndarray:
        """Sets similar to ``own``, whose shingles are all in the lists."""
        at = np.searchsorted(self.shingles, own)
        at = at[np.argsort(self.ends[at] - self.starts[at])]
        required = -(-percent * len(own) // 100)
        merged = len(own) - required + 1  # a similar set is in one of these at least
        count = self._merge(at[:merged])
        close = (count > 0) & (self.sizes * 100 >= percent * len(own)) & (len(own) * 100 >= percent * self.sizes)
        found, rest = np.flatnonzero(close), at[merged:]
        if len(found) * 16 > len(self.sizes):  # most sets are wanted: reading the lists beats probing them
            count += self._merge(rest)
        elif len(rest):
            wanted = rest[:, None] * len(self.sizes) + found
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            count[found] += (self.entries[place] == wanted).sum(axis=0)
        union = len(own) + self.sizes[found] - count[found]
        return found[100 * count[found] >= percent * union]

    def _merge(self, lists: np.ndarray) -> np.ndarray:
        """In how many of ``lists`` each set is."""
        held = [self.owners[a:b] for a, b in zip(self.starts[lists], self.ends[lists])]
        return np.bincount(np.concatenate(held) if held else np.array([], np.int64), minlength=len(self.sizes))


def link_block(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the block's similar sets as they are joined by all links: each to its group's first set."""
    lists, first = Lists(sets), np.arange(len(sets))
    for i, own in enumerate(sets):
        if not first.any():
            break  # all are in one group already
        groups = np.unique(first[lists.similar(own, percent)])
        if len(groups) > 1:
            first[np.isin(first, groups)] = groups[0]
    return [(int(nodes[i]), int(nodes[f])) for i, f in enumerate(first) if i != f]


def _small(table: DataFrame) -> DataFrame:
    """``table``, marked for sending to every task if it was counted to be small."""
    return F.broadcast(table) if table.count() <= FEW_ROWS else table


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs of nodes whose connected components hold every similar pair."""
    rows = sets.select("node", F.explode("classes").alias("c")).select("node", "c.size_class", "c.need", F.explode("c.signatures").alias("signature"))
    rows = rows.unionByName(  # sets that may share no signature with a partner share one that says so
        sets.select("node", F.explode("classes").alias("c")).where("c.need <= 0")
        .select("node", "c.size_class", "c.need", (-F.col("c.size_class").cast("long") - 1).alias("signature"))
    )
    same, by_node = Window.partitionBy("signature"), Window.partitionBy("signature").orderBy("node")
    once = rows.withColumn("before", F.lag("node").over(by_node)).where("before is null or before != node").drop("before")
    met = materialised(once.withColumns({"n": F.count("node").over(same), "first": F.min("node").over(same)}).where("n > 1"), "lists")
    long = F.col("n") > LONG_LIST
    spare = met.groupBy("node", "size_class").agg((F.first("need") - F.count_if(long)).alias("spare"))
    met = met.join(spare, ["node", "size_class"])

    members = F.array_sort(F.collect_list(F.struct("node", "spare")))
    short = met.where(~long).groupBy("signature", "size_class").agg(members.alias("m")).where(F.size("m") > 1)
    pair = lambda x: lambda y: F.struct(x["node"].alias("a"), y["node"].alias("b"), F.greatest(x["spare"], y["spare"]).alias("least"))
    behind = lambda x, i: F.transform(F.slice("m", i + 2, F.lit(LONG_LIST)), pair(x))
    pairs = short.select("size_class", F.explode(F.flatten(F.transform("m", behind))).alias("p")).select("size_class", "p.*")
    pairs = pairs.groupBy("a", "b", "size_class").agg(F.count("a").alias("n"), F.max("least").alias("least")).where("n >= least")

    crowded = met.where(long & (F.col("spare") <= 0)).select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    return pairs.select("a", "b").unionByName(crowded)


def _search(members: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Links found within each ``cluster, block`` of ``members`` (``node, shingles``), dealt to ``tasks`` groups."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in group.groupby(["cluster", "block"]):
            block = block.drop_duplicates("node")
            found += link_block(block["node"].to_numpy(), [np.asarray(s).view(np.uint64) for s in block["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"])

    task = F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks))
    return members.groupBy(task.alias("task")).applyInPandas(links, "a long, b long")


def _cluster_links(spark: SparkSession, members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links that connect the similar sets of every cluster (``cluster, blocks, node, shingles``)."""
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * SHARED) == 0
    blocks = F.when(shared, everywhere).otherwise(F.array(own))
    members = materialised(members, "members")
    tasks = members.count() * 10 // block + 1  # so that no task holds much more than one block
    links = materialised(_search(members.withColumn("block", F.explode(blocks)), percent, tasks), "links")
    large = members.where("blocks > 1").select("cluster", "blocks", "node", F.size("shingles").alias("n")).distinct()
    if large.isEmpty():
        return links
    of = connected_components(spark, links)
    named = large.join(of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("cluster", "component").agg(F.count("node").alias("n"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("m")).select("cluster", F.col("m.component").alias("main"))
    # every set outside the main component meets all others: their parts are paired with all blocks
    named = named.join(main, "cluster").withColumn("rest", F.col("component") != F.col("main"))
    share = F.sum(F.when(F.col("rest"), F.col("n"))) / F.sum("n")
    parts = named.groupBy("cluster").agg(F.ceil(F.first("blocks") * share).cast("int").alias("parts"))
    named = named.join(parts.where("parts > 0"), "cluster")
    part = F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")).cast("int")
    as_block = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: own * F.col("parts") + p)
    as_part = F.when(F.col("rest"), F.transform(everywhere, lambda b: b * F.col("parts") + part)).otherwise(F.array().cast("array<int>"))
    again = named.withColumn("block", F.explode(F.array_union(as_block, as_part)))
    again = again.select("node", "block").join(members, "node")  # whole sets move once, after all is settled
    return links.unionByName(_search(again.select("cluster", "block", "node", "shingles"), percent, tasks))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``row_id, doc_id, n_shingles, component_id, component`` for every row of ``docs``.

    Documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; a text of fewer words is one
    shingle. ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included. Null, empty and blank texts have no shingles and no
    links. Repeated rows stay; rows with a null id have a null component unless
    linked to one with an id. Other columns are ignored. ``row_id`` is a hash of id
    and text; ``component`` numbers the groups by their texts alone, and is null without shingles.
    """
    spark = docs.sparkSession
    ship_package()

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for start, batch in in_parts(batches):
            rows, seen = [], seen if start else set()
            for s in shingle_sets(batch["text"].tolist(), size):
                node = int(_mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None
                found = part_signatures(s, percent) if len(s) and node not in seen else []  # copies say the same
                seen.add(node)
                rows.append((len(s), node, [{"size_class": c, "need": need, "signatures": sig} for c, need, sig in found]))
            found = pd.DataFrame(rows, columns=["n_shingles", "node", "classes"], index=batch.index)
            yield pd.concat([batch.drop(columns="text"), found.astype({"node": "Int64"})], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.xxhash64(docs["doc_id"], docs["text"]).alias("row_id"), "doc_id", "text")
    classes = "array<struct<size_class:int,need:int,signatures:array<long>>>"
    sets = materialised(keyed.mapInPandas(described, f"row_id long, doc_id {id_type}, n_shingles long, node long, classes {classes}"), "shingles")

    clusters = connected_components(spark, _candidates(sets.where("node is not null")))
    one_row = sets.join(_small(clusters), "node").groupBy("node").agg(F.min("row_id").alias("row_id"), F.first("component").alias("cluster"), F.first("n_shingles").alias("n"))
    one_row = materialised(one_row, "clusters")
    blocks = one_row.groupBy("cluster").agg(F.ceil(F.greatest(F.count("node") / block, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = one_row.join(blocks, "cluster")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, batch in in_parts(batches):
            yield batch.drop(columns="text").assign(shingles=[s.view(np.int64) for s in shingle_sets(batch["text"].tolist(), size)])

    texts = keyed.select("row_id", "text").join(_small(wanted), "row_id").select("cluster", "blocks", "node", "text")
    members = texts.mapInPandas(whole_sets, "cluster long, blocks int, node long, shingles array<long>")
    found = connected_components(spark, _cluster_links(spark, members, percent, block))

    # smallest id of each component, from the smallest id of each distinct set
    least = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    least = least.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = least.join(named, "component").select("node", "component", "component_id")
    group = F.coalesce("component_id", "doc_id").alias("component_id")
    return sets.join(by_node, "node", "left").select("row_id", "doc_id", "n_shingles", group, "component")


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest ``doc_id``.

    Rows without words are in no group and all stay.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    groups = similar_groups(docs, size, percent).where("component is not null").groupBy("component").agg(F.min(rank).alias("first"))
    keyed = docs.withColumn("_row", F.xxhash64(docs["doc_id"], docs["text"]))
    has_words = F.coalesce(docs["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = keyed.where(has_words).join(groups.select(F.col("first.row_id").alias("_row")), "_row")
    one = chosen.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row"))).where("_copy = 1")
    return one.select(*docs.columns).unionByName(docs.where(~has_words))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    found = similar_groups(read_table(spark, folder, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")
