"""Finding personal data: fixed forms first, then identifiers that stand where such data stands.

E-mail and IP addresses, payment cards and phone numbers have forms that
expressions find. Those finds are seeds: the words right before them become
patterns. A pattern is trusted by how many of the identifiers behind it are
already believed to be personal data, and an identifier by the patterns that
introduce it; both are scored in turn for a few rounds. Identifiers in other
forms that end up trusted are added, such as a phone number without country
code after words that always introduce phone numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import materialised

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: The forms of each kind, in the order in which spans that start together are listed. They match just what the plain
#: forms ``local@host.name``, four numbers with dots, digits with single separators and ``+`` with digits match, but
#: start only where a match can start and never go back, so that long runs take linear time.
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: what each kind's form must occur with, to pass over most texts quickly
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: a word with a digit or @: what may be an identifier
MENTION = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

#: Forms that each kind may have besides, too loose to tell without the words before: addresses without dots, IPv6,
#: masked or mistyped cards, and phone numbers without country code (but no dates or grouped thousands).
LOOSE_FORMS = {
    "email": r"^[^@]++@[^@]++$",
    "ip": r"^\[?(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[^:]*+(?::[^:]++)*+::)[0-9A-Fa-f:]++)[^\w\s]*+$",
    "card": r"^(?:[0-9Xx*]-?){12,19}[^\w\s]*+$",
    "phone": (
        r"^(?=(?:[^0-9]*+[0-9]){7,15}[^0-9]*+$)"
        r"(?![0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4}(?![0-9]))"
        r"(?![0-9]{1,3}(?:\.[0-9]{3}){2,4}(?![0-9]))"
        r"\(?[0-9][0-9()./-]*+[^\w\s]*+$"
    ),
}

ROUNDS, TRUST, SEEDS = 3, 0.8, 5
PIECE = 2048  # code points of a text that are masked together

_SPANS = "array<struct<start:int,end:int,word:string,before:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often, and in whatever loop, it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _cut(values: Column, size: int) -> Column:
    """``values``, which aren't empty, in arrays of ``size``."""
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int"))
    return F.transform(starts, lambda i: F.slice(values, i * size + 1, F.lit(size)))


def located(text: Column, form: str, block: int = 64) -> Column:
    """Every match of ``form`` from left to right: ``start, end, word`` and the text ``before`` it.

    A match ends where the lengths up to it add up to. They are summed by
    blocks and blocks of blocks first, so that texts with very many matches
    take little more than linear time.
    """
    between = F.split(text, form, -1)
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("word"), between.alias("gap"))
    matches = F.transform(
        found,
        lambda m: F.struct(
            m["word"].alias("word"), F.right(m["gap"], F.lit(80)).alias("before"), F.length(m["word"]).alias("length"),
            (F.length(m["gap"]) + F.coalesce(F.length(m["word"]), F.lit(0))).alias("step"),
        ),
    )
    sums = lambda values: F.transform(_cut(values, block), _sum)

    def spans(matches: Column, steps: Column, blocks: Column, wide: Column) -> Column:
        def span(m: Column, i: Column) -> Column:
            b, w = F.floor(i / block).cast("int"), F.floor(i / block**2).cast("int")
            before = _sum(F.slice(wide, F.lit(1), w)) + _sum(F.slice(blocks, w * block + 1, b - w * block))
            end = before + _sum(F.slice(steps, b * block + 1, i - b * block + 1))
            return F.struct((end - m["length"]).alias("start"), end.alias("end"), m["word"].alias("word"), m["before"].alias("before"))

        return F.transform(F.slice(matches, F.lit(1), F.size(matches) - 1), span)  # the last one is the text's end

    return _with(
        matches,
        lambda m: _with(
            F.transform(m, lambda x: x["step"]),
            lambda steps: _with(sums(steps), lambda blocks: _with(sums(blocks), lambda wide: spans(m, steps, blocks, wide))),
        ),
    )


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.when(i % 2 == 1, F.substr(F.reverse(digits), i, F.lit(1))).otherwise(
        F.translate(F.substr(F.reverse(digits), i, F.lit(1)), "0123456789", "0246813579")
    )
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i).cast("int")) % 10 == 0


def _valid(kind: str, word: Column) -> Column:
    digits = F.regexp_replace(word, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": word.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
        "card": luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def scan(docs: DataFrame) -> DataFrame:
    """``row_id, doc_id, base, mentions`` for every row.

    ``base`` holds the spans of all kinds in order; ``mentions`` the other words
    that may be identifiers, with the two words before each. ``row_id`` is a hash of id and text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.xxhash64(docs["doc_id"], text).alias("row_id"), "doc_id", text.alias("text"))
    none = F.array().cast(_SPANS)
    digits_or_at = F.col("text").rlike("[0-9@]")
    for kind, form in FORMS.items():
        has = digits_or_at & F.col("text").contains(HINTS[kind]) & F.col("text").rlike(form)
        rows = rows.withColumn(kind, F.when(has, located(F.col("text"), form)).otherwise(none))
    rows = rows.withColumn("mention", F.when(digits_or_at, located(F.col("text"), MENTION)).otherwise(none))

    def valid_spans(rank: int, kind: str) -> Column:
        span = lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            s["word"].alias("word"), _introduction(s["before"]).alias("context"),
        )
        return F.transform(F.filter(kind, lambda s: _valid(kind, s["word"])), span)

    kinds = [valid_spans(rank, kind) for rank, kind in enumerate(FORMS)]
    rows = rows.select("row_id", "doc_id", F.array_sort(F.concat(*kinds)).alias("base"), "mention")
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    reach = lambda spans: F.struct(
        spans[0]["start"].alias("start"), F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("spans")
    )
    identifier = lambda m: m["word"].contains("@") | (F.length(F.regexp_replace(m["word"], "[^0-9]", "")) >= 5)
    # a mention is compared with the spans of those blocks only that reach it
    apart = lambda blocks: F.filter(
        "mention", lambda m: identifier(m) & ~F.exists(blocks, lambda b: meet(m, b) & F.exists(b["spans"], lambda s: meet(m, s)))
    )
    mentions = F.transform(
        F.when(F.size("base") == 0, F.filter("mention", identifier)).otherwise(_with(F.transform(_cut(F.col("base"), 256), reach), apart)),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["word"].alias("word"), _introduction(m["before"]).alias("context")),
    )
    return rows.select("row_id", "doc_id", "base", mentions.alias("mentions"))


def _introduction(before: Column) -> Column:
    """The last two words of ``before`` in lower case, or '' if there are fewer."""
    return F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s+$", 1))


def trusted_identifiers(scanned: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, seeds: int = SEEDS) -> DataFrame:
    """``word, kind`` of identifiers in other forms that trusted patterns introduce.

    The graph links patterns (two words) and the distinct identifiers behind
    them. A pattern's score for a kind is the mean belief in its identifiers,
    without those not yet believed that may be of the kind by their loose form: they
    speak neither for nor against it. It counts from ``trust`` on and with ``seeds``
    believed ones at least. An identifier is believed as much as its best pattern;
    one without the kind's loose form needs a pattern that is trusted even if all
    its identifiers are counted and none is believed for its loose form. Seeds stay
    certain.
    """
    seen = scanned.select(F.explode("base").alias("s")).select("s.context", "s.word", "s.kind")
    others = scanned.select(F.explode("mentions").alias("m")).select("m.context", "m.word", F.lit(None).cast("string").alias("kind"))
    links = materialised(seen.unionByName(others).where("context != ''").distinct(), "contexts")
    may_be = F.filter(F.array(*[F.when(F.col("word").rlike(form), kind) for kind, form in LOOSE_FORMS.items()]), lambda k: k.isNotNull())
    words = links.groupBy("context", "word").agg(F.max("kind").alias("kind")).select("context", "word", F.when(F.col("kind").isNull(), may_be).alias("may_be"))
    behind = words.groupBy("context").agg(F.count("word").alias("n"))
    loose = words.select("context", F.explode("may_be").alias("kind")).groupBy("context", "kind").agg(F.count("kind").alias("loose"))
    certain = links.where("kind is not null").select("word", "kind", F.lit(1.0).alias("belief"), F.lit(True).alias("any_form")).distinct()
    open_links = links.where("kind is null").select("context", "word", may_be.alias("may_be"))
    fits = F.array_contains("may_be", F.col("kind"))
    counted = F.col("n") - F.coalesce("loose", F.lit(0)) + F.col("settled")
    belief, found = certain, None
    for _ in range(rounds):
        patterns = (
            words.join(belief, "word")
            .groupBy("context", "kind")
            .agg(
                F.sum("belief").alias("held"), F.sum(F.when(F.col("any_form"), F.col("belief"))).alias("firm"),
                F.count("word").alias("known"), F.count_if(fits).alias("settled"),
            )
            .where(F.col("known") >= seeds)
            .join(behind, "context")
            .join(loose, ["context", "kind"], "left")
            .where(F.col("held") >= trust * counted)
            .select("context", "kind", (F.col("held") / counted).alias("score"), F.coalesce(F.col("firm") >= trust * F.col("n"), F.lit(False)).alias("any_form"))
        )
        best = F.max(F.struct("any_form", "score", "kind"))
        introduced = open_links.join(patterns, "context").where(F.col("any_form") | fits)
        found = introduced.groupBy("word").agg(best.alias("b")).select("word", "b.kind", F.col("b.score").alias("belief"), "b.any_form")
        found = materialised(found, "identifiers")
        belief = certain.unionByName(found)
    return found.select("word", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``row_id, doc_id, base, spans`` for every row of ``docs``.

    ``base`` holds the spans found by form and ``spans`` those and the ones
    found by context: structs of ``start, rank, end, kind`` in code points, end
    exclusive, ordered by start and then by kind. Null and empty texts have
    none. Repeated rows stay; columns other than ``doc_id`` and ``text`` are ignored.
    """
    scanned = materialised(scan(docs), "personal-data")
    rank = F.array_position(F.array(*map(F.lit, FORMS)), F.col("kind")).cast("int") - 1
    more = (
        scanned.select("row_id", F.explode("mentions").alias("m"))
        .join(trusted_identifiers(scanned), F.col("m.word") == F.col("word"))
        .groupBy("row_id")
        .agg(F.collect_set(F.struct(F.col("m.start"), rank.alias("rank"), F.col("m.end"), "kind")).alias("more"))
    )
    bare = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = scanned.select("row_id", "doc_id", bare.alias("base")).join(more, "row_id", "left")
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return joined.select("row_id", "doc_id", "base", spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``[email]``.

    Where spans overlap, the text from the first start to the last end is
    replaced once. Texts without personal data, and nulls, stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).select("row_id", F.col("spans").alias("_spans")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit(""))))
    text = keyed["text"]

    def part(piece: Column, i: Column) -> Column:
        """A piece of the text with its spans masked; the mark of a span stands in the piece where it starts."""
        first = i * PIECE

        def step(state: Column, s: Column) -> Column:
            gap = F.substring(piece, state["at"] - first + 1, s["start"] - state["at"])
            mark = F.concat(F.lit("["), s["kind"], F.lit("]"))
            new = F.struct(s["end"].alias("at"), F.concat(state["text"], gap, mark).alias("text"))
            longer = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["text"].alias("text"))
            return F.when(s["start"] >= state["at"], new).otherwise(longer)

        here = F.filter(found["_spans"], lambda s: (s["start"] < first + PIECE) & (s["end"] > first))
        rest = lambda state: F.concat(state["text"], F.substring(piece, state["at"] - first + 1, F.lit(PIECE)))
        return F.aggregate(here, F.struct(first.alias("at"), F.lit("").alias("text")), step, rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    masked = F.when(found["_spans"].isNull(), text).otherwise(F.array_join(F.transform(pieces, part), ""))
    joined = keyed.join(found, keyed["_row"] == found["row_id"], "left")
    return joined.select(*[masked.alias("text") if c == "text" else keyed[c] for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what has a fixed form, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, FORMS), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
