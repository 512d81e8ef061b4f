"""Text normalisation.

``clean`` turns NULL into '' and strips outer white space, Unicode spaces
included; ``norm`` also upper-cases. Identifiers (tickets, events,
competitions) are compared as cleaned text everywhere in the library.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII controls \t-\r and \x1c-\x1f, the
# space, and the Unicode space and separator characters (all within the first 0x3001 code points).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
_NON_SPACE_WS = "".join(ch for ch in WHITESPACE if ch != " ")
_CLASS = "[" + WHITESPACE + "]"
_OUTER_SPACE = f"^{_CLASS}+|{_CLASS}+$"
_INNER_SPACE = f"{_CLASS}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """NULL becomes '', outer white space is removed, case is kept.

    Plain spaces are removed by ``trim`` (a byte scan); the regular
    expression runs only on the rare values that still start or end with
    another white-space character, such as a tab or a no-break space.
    """
    t = F.trim(F.coalesce(_col(c).cast("string"), F.lit("")))
    ws = F.lit(_NON_SPACE_WS)
    edge = (F.instr(ws, F.substring(t, 1, 1)) + F.instr(ws, F.substring(t, -1, 1))) > 0
    return F.when((F.length(t) > 0) & edge, F.regexp_replace(t, _OUTER_SPACE, "")).otherwise(t)


def norm(c: str | Column) -> Column:
    """``clean`` and upper-case: the form used for codes such as sport or status."""
    return F.upper(clean(c))


def canon(c: str | Column) -> Column:
    """``norm`` with inner runs of white space collapsed to one space."""
    return F.regexp_replace(norm(c), _INNER_SPACE, " ")


def clean_list(values: Iterable[object] | None, upper: bool = False) -> tuple[str, ...]:
    """Clean a parameter list on the driver: strip entries, drop blanks and repeats, keep order.

    Parameter lists are short settings (event ids, sports, markets), not data.
    """
    out: list[str] = []
    for v in values or ():
        if v is None:
            continue
        s = str(v).strip()
        if upper:
            s = s.upper()
        if s and s not in out:
            out.append(s)
    return tuple(out)


def norm_list(values: Iterable[object] | None) -> tuple[str, ...]:
    return clean_list(values, upper=True)
