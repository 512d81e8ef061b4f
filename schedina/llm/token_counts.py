"""Counting a sentence-piece tokenizer's tokens with a finite-state transducer.

Merging by rank has a property that makes it finite-state: the tokens of a
text's prefix end in one certain last token, and which one depends only on the
last tokens of the few shorter prefixes that a piece can still span. That
bounded history is the transducer's state. Reading a character gives the next
state and the change in the number of tokens, so counting is one pass that
never builds tokens. States are worked out when first met and kept, up to a
number of transitions; then all but the present state are worked out anew.

Where a word ends and a space begins no piece can continue, so the transducer
is back in its first state there. A stretch between two such points always
adds the same count, which is remembered per stretch. It also lets a long text
be cut anywhere: a chunk's effect is what it holds before its first and after
its last such point, and the count between. Effects of neighbouring chunks
combine associatively, in a balanced tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table, tokenizer_file
from schedina.sources.storage import ship_package

SPACE = "▁"
CHUNK_CHARS = 1 << 16
REMEMBERED = 1 << 20  # stretches whose counts a worker keeps
MOVES = 1 << 19  # transitions that a worker keeps, and as many pairs of pieces
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NEVER = float("inf")


@dataclass
class Pieces:
    """Merge ranks of all pieces, and how each piece comes about.

    ``left`` and ``right`` hold, for every piece that its own text encodes to,
    the parts standing at its left and right edge over time: ``(part, rank
    that formed it, rank that absorbed it)``.
    """

    rank: dict[str, float]
    left: dict[str, list[tuple[str, float, float]]] = field(default_factory=dict)
    right: dict[str, list[tuple[str, float, float]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for piece in self.rank:
            self._trace(piece)

    def _trace(self, piece: str) -> None:
        parts, left, right = list(piece), [(piece[0], -1.0, _NEVER)], [(piece[-1], -1.0, _NEVER)]
        while len(parts) > 1:
            r, i = min((self.rank.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if r == _NEVER:
                return
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            for at, edge in ((0, left), (len(parts) - 1, right)):
                if i == at:
                    edge[-1] = (*edge[-1][:2], r)
                    edge.append((parts[i], r, _NEVER))
        self.left[piece], self.right[piece] = left, right


def read_pieces(model: bytes) -> Pieces:
    """Pieces of a byte-fallback BPE model without text normalisation."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
    rank = {sp.id_to_piece(i): -sp.get_score(i) for i in range(len(sp)) if not special(i)}
    if any(SPACE in p.lstrip(SPACE) for p in rank) or sp.normalize("ﬁ  Ａ") != f"{SPACE}ﬁ{SPACE * 2}Ａ":
        raise ValueError("needs a model whose pieces hold no space after a letter and that leaves text as it is")
    return Pieces(rank)


class Transducer:
    """Deterministic transducer over characters whose transitions emit changes of the token count."""

    START = (("", None, 0),)

    def __init__(self, pieces: Pieces, most_moves: int = MOVES):
        self.pieces = pieces
        self.most_moves = most_moves
        self.open = {p[:i] for p in pieces.rank for i in range(1, len(p))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Go back to the first state as the only one."""
        self.states = {self.START: 0}
        self.histories = [self.START]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        if len(self.pairs) > self.most_moves:
            self.pairs.clear()
        self.n_moves = 0

    def _state(self, history: tuple) -> int:
        if history not in self.states:
            self.states[history] = len(self.histories)
            self.histories.append(history)
            self.moves.append({})
        return self.states[history]

    def _follows(self, last: str | None, piece: str) -> bool:
        """Whether ``last`` and ``piece`` stay two tokens, because no merge across their border ever comes first."""
        if last is None:
            return True
        known = self.pairs.get((last, piece))
        if known is None:
            rank = self.pieces.rank
            known = self.pairs[last, piece] = not any(
                max(a_from, b_from) < min(a_to, b_to) and (r := rank.get(a + b)) is not None and r < a_to and r <= b_to
                for a, a_from, a_to in self.pieces.right[last]
                for b, b_from, b_to in self.pieces.left[piece]
            )
        return known

    def _move(self, state: int, char: str) -> tuple[int, int]:
        spans, end = [], None
        for text, last, count in self.histories[state]:
            text += char
            if end is None and text in self.pieces.left and self._follows(last, text):
                end = (text, count + 1)
            if text in self.open:
                spans.append((text, last, count))
        if end is None:  # not in the vocabulary: one token for each of its bytes
            return 0, len(char.encode())
        history = (*((text, last, count - end[1]) for text, last, count in spans), ("", end[0], 0))
        return self._state(history), end[1]

    def run(self, text: str) -> int:
        """Number of tokens of ``text``, whose spaces are written as SPACE."""
        state = total = 0
        moves = self.moves
        for char in text:
            move = moves[state].get(char)
            if move is None:
                if self.n_moves >= self.most_moves:
                    history = self.histories[state]
                    self.forget()
                    state, moves = self._state(history), self.moves
                self.n_moves += 1
                move = moves[state][char] = self._move(state, char)
            state = move[0]
            total += move[1]
        return total


class StretchCounts(dict):
    """Tokens of each stretch between two points where the transducer starts anew."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, stretch: str) -> int:
        n = self.transducer.run(stretch)
        if len(stretch) <= 64:
            if len(self) >= REMEMBERED:  # keeps a long-lived worker's memory bounded
                self.clear()
            self[stretch] = n
        return n

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, _STRETCH.findall(text)))


@dataclass(frozen=True)
class Effect:
    """What a chunk does: text before its first restart, tokens up to its last one, text after it.

    ``tail`` is None for a chunk without a restart, which is all ``head``.
    """

    head: str
    count: int = 0
    tail: str | None = None


def effect(chunk: str, counts: StretchCounts) -> Effect:
    first = re.search(f"(?<=[^{SPACE}]){SPACE}", chunk)
    if not first:
        return Effect(chunk)
    last = re.search(f"{SPACE}+[^{SPACE}]*$|{SPACE}*[^{SPACE}]+$", chunk)
    start, end = first.start(), max(first.start(), last.start())
    return Effect(chunk[:start], counts.count(chunk[start:end]), chunk[end:])


def combine(a: Effect, b: Effect, counts: StretchCounts) -> Effect:
    """The effect of two neighbouring chunks; associative."""
    if a.tail is None or b.tail is None:
        if a.tail is None and b.tail is None:
            return effect(a.head + b.head, counts)
        if a.tail is None:
            joined = effect(a.head + b.head, counts)
            if joined.tail is None:
                return Effect(joined.head, b.count, b.tail)
            return Effect(joined.head, joined.count + counts.count(joined.tail) + b.count, b.tail)
        joined = effect(a.tail + b.head, counts)
        if joined.tail is None:
            return Effect(a.head, a.count, joined.head)
        return Effect(a.head, a.count + counts.count(joined.head) + joined.count, joined.tail)
    return Effect(a.head, a.count + counts.count(a.tail + b.head) + b.count, b.tail)


def count_text(text: str | None, counts: StretchCounts, chunk_chars: int = CHUNK_CHARS) -> int:
    """Tokens of a whole text, long ones by chunks."""
    if not text:
        return 0
    text = SPACE + text.replace(" ", SPACE)
    if len(text) <= chunk_chars:
        return counts.count(text)
    effects = [effect(text[i : i + chunk_chars], counts) for i in range(0, len(text), chunk_chars)]
    while len(effects) > 1:
        pairs = [combine(a, b, counts) for a, b in zip(effects[::2], effects[1::2])]
        effects = pairs + effects[len(pairs) * 2 :]
    return counts.count(effects[0].head) + effects[0].count + counts.count(effects[0].tail or "")


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``model`` is the content of a sentence-piece BPE model file. Counts are
    those of its library without begin and end tokens. Null and empty texts
    have 0 bytes and tokens; repeated rows and null ids each keep their row;
    columns other than ``doc_id`` and ``text`` are ignored. ``over_limit``
    tells texts of more than ``limit`` tokens.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = shared.value  # one object in each Python worker, so later tasks find the states of earlier ones
        if "counts" not in kept:
            kept["counts"] = StretchCounts(Transducer(read_pieces(kept["model"])))
        counts = kept["counts"]
        for batch in batches:
            n = [count_text(text, counts) for text in batch.pop("text")]
            yield batch.assign(n_tokens=pd.Series(n, index=batch.index, dtype="int64"))

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInPandas(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k sentence-piece vocabulary, and which exceed a 4,096-token context."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
