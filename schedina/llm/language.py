"""Telling a text's language by cross-parsing it against labelled text.

For each language a suffix automaton of some labelled text recognises every
substring of it. A document is cut, from its start, into phrases that are each
the longest match in a language's text; text in that language needs few, long
phrases. The language with the fewest phrases for each character wins.

The automata are small fixed tables, fitted once and sent to every task. A task
advances many blocks of text together, one character at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedina.llm.inputs import read_table
from schedina.sources.storage import ship_package

UNKNOWN = "und"
#: labelled texts per language that may be drawn on, and characters used of them; both bound the fit, not its use
TRAIN_TEXTS, TRAIN_CHARS = 64, 40_000
#: long texts are parsed in blocks; a phrase ends with its block
BLOCK_CHARS = 2048
#: rows and blocks handled together; both bound a worker's memory
ROWS, BLOCKS = 512, 2048


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in moves[at]:
            moves[at][char] = new
            at = link[at]
        if at >= 0:
            target = moves[at][char]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(char) == target:
                    moves[at][char] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


def overlaid(rows: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, owner, value``: sparse rows of a table laid over each other without collisions.

    Row ``r`` holds ``value[base[r] + column]`` for a column (below ``width``) if
    ``owner`` there is ``r``, and nothing otherwise. Its size follows the filled
    cells alone. Rows of one cell come last and fill the gaps.
    """
    base = np.zeros(len(rows), np.int32)
    used, at, single = bytearray(4 * width), width, False
    for r in sorted((r for r in range(len(rows)) if rows[r]), key=lambda r: -len(rows[r])):
        columns = sorted(rows[r])
        if len(columns) == 1 and not single:
            single, at = True, width
        while True:
            at = used.find(0, at)
            if at < 0 or at + width > len(used):
                at = at if at >= 0 else len(used)
                used.extend(bytes(len(used)))
            if not any(used[at + c - columns[0]] for c in columns):
                break
            at += 1
        base[r] = at - columns[0]
        for c in columns:
            used[base[r] + c] = 1
    owner, value = np.full(len(used), -1, np.int32), np.zeros(len(used), np.int32)
    for r, row in enumerate(rows):
        for column, v in row.items():
            owner[base[r] + column], value[base[r] + column] = r, v
    return base, owner, value


class Parser:
    """Suffix automata of several languages in one table of transitions by state and character class.

    State 0 means "no such substring"; characters that no training text holds share class 0.
    """

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        alphabet = sorted(set("".join(texts.values())))
        self.classes = np.zeros(0x110000, np.int32)
        self.classes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        number = {c: i for i, c in enumerate(alphabet, 1)}
        self.roots, rows = [], [{}]
        for language in self.languages:
            before = len(rows)
            self.roots.append(before)
            rows += [{number[c]: target + before for c, target in moves.items()} for moves in suffix_automaton(texts[language])]
        self.base, self.owner, self.target = overlaid(rows, len(alphabet) + 1)

    def _moved(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        at = self.base[state] + char
        return np.where(self.owner[at] == state, self.target[at], 0)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases each text is parsed into, one column per language."""
        total = np.zeros((len(texts), len(self.roots)), np.int64)
        blocks = ((i, t[k : k + BLOCK_CHARS]) for i, t in enumerate(texts) for k in range(0, len(t), BLOCK_CHARS))
        while cut := sorted(islice(blocks, BLOCKS), key=lambda b: -len(b[1])):
            np.add.at(total, np.array([i for i, _ in cut], np.int64), self._counted(cut))
        return total

    def _counted(self, cut: list[tuple[int, str]]) -> np.ndarray:
        """Phrases of each block, for blocks of falling length."""
        sizes = np.array([len(b) for _, b in cut], np.int64)
        codes = self.classes[np.frombuffer("".join(b for _, b in cut).encode("utf-32-le", "replace"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        active = len(cut) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
        roots = np.array(self.roots, np.int32)
        state = np.tile(roots, (len(cut), 1))
        count = np.ones((len(cut), len(roots)), np.int64)
        for step, n in enumerate(active):
            char = codes[starts[:n] + step][:, None]
            moved = self._moved(state[:n], char)
            ended = moved == 0
            count[:n] += ended
            again = self._moved(roots, char)  # the next phrase starts with this character
            state[:n] = np.where(ended, np.where(again == 0, roots, again), moved)
        return count


def fit(labelled: DataFrame, texts: int = TRAIN_TEXTS, chars: int = TRAIN_CHARS) -> Parser | None:
    """Learn from ``labelled`` (``text, lang``); null where no row has both.

    Up to ``texts`` distinct texts per language, chosen by a hash of the text,
    give ``chars`` characters at most. A text is taken evenly with the others so
    that none fills the whole sample.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    marked = rows.select("lang", F.xxhash64("text").alias("mark")).distinct()
    chosen = marked
    for keys in (["lang", F.pmod("mark", F.lit(256))], ["lang"]):  # the first step spreads a language over many tasks
        first = Window.partitionBy(*keys).orderBy("mark")
        chosen = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).select("lang", "mark")
    picks = [(r.lang, r.mark) for r in chosen.collect()]
    if not picks:
        return None
    each = chars // texts + 1
    wanted = F.xxhash64("text").isin([m for _, m in picks])
    sample = rows.where(wanted).select("lang", F.xxhash64("text").alias("mark"), F.left("text", F.lit(each * 4)).alias("text"))
    by_language: dict[str, dict[int, str]] = {}
    for r in sample.distinct().collect():
        if (r.lang, r.mark) in set(picks):
            by_language.setdefault(r.lang, {})[r.mark] = r.text
    joined = {}
    for lang, found in by_language.items():
        share = max(each, chars // len(found))
        joined[lang] = "\n".join(found[m][:share] for m in sorted(found))[:chars]
    return Parser(joined)


def predict(docs: DataFrame, parser: Parser | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) after its columns.

    Only ``text`` is looked at. Null texts and texts without letters are ``und``
    with score 0, as is everything when nothing could be learned. The score is
    the winner's share when languages are weighed by how few phrases they need;
    ties go to the language that sorts first. Repeated rows each keep their row.
    """
    ship_package()
    docs = docs.drop("lang_pred", "score")
    text_at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(parser and vars(parser))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value and object.__new__(Parser)
        if known:
            vars(known).update(shared.value)
        for batch in (b.slice(start, ROWS) for b in batches for start in range(0, b.num_rows, ROWS)):
            lang, score = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            at = np.flatnonzero(batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False))
            if known and len(at):
                texts = batch.column(text_at).take(pa.array(at)).to_pylist()
                rate = known.phrases(texts) / np.array([len(t) for t in texts])[:, None]
                best = rate.argmin(axis=1)
                weight = (rate.min(axis=1, keepdims=True) / rate) ** 8
                for i, b, s in zip(at, best, 1 / weight.sum(axis=1)):
                    lang[i], score[i] = known.languages[b], s
            found = [pa.array(lang, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.withColumn("_letters", letters).mapInArrow(predicted, T.StructType([*docs.schema, *found]))


def held_out() -> F.Column:
    """Documents kept from the fit, a quarter of all by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from its own labelled rows that aren't held out."""
    return predict(docs, fit(docs.where(~held_out()).select("text", "lang")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents")
    parser = fit(docs.where(~held_out()).select("text", "lang"))
    return predict(docs.select("doc_id", "text"), parser).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
