"""Typed settings of the four promotion kinds.

Settings are immutable values passed to a campaign run, never module state,
so concurrent runs cannot overwrite each other's parameters. List parameters
are cleaned on construction: entries stripped, blanks and repeats dropped,
order kept (sports also upper-cased). An empty optional list switches its
rule off; an empty required list is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from typing import Any, Mapping

from schedina.functions.text import clean_list, norm_list

DEFAULT_CUTOFF = "2026-05-01 00:00:00"

KINDS = ("exact_combo", "single_live", "accumulator", "combo_outcomes")


def _tuple(xs: Any) -> tuple[str, ...]:
    return clean_list(xs)


def _off(x: float | None) -> float | None:
    """NULL, NaN and 0 all switch an optional numeric bound off."""
    if x is None:
        return None
    try:
        v = float(x)
    except (TypeError, ValueError):
        return None
    if v != v or v == 0:
        return None
    return v


def _opt_text(x: Any) -> str | None:
    if x is None:
        return None
    s = str(x)
    return s if s.strip() else None


@dataclass(frozen=True)
class _Common:
    cutoff: str = DEFAULT_CUTOFF
    des_stato: str | None = None
    cf: str | None = None
    markets: tuple[str, ...] = ()
    min_leg_odds: float | None = 1.5
    stake_min: float | None = None
    stake_max: float | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "markets", _tuple(self.markets))
        object.__setattr__(self, "des_stato", _opt_text(self.des_stato))
        object.__setattr__(self, "cf", _opt_text(self.cf))
        object.__setattr__(self, "stake_min", _off(self.stake_min))
        object.__setattr__(self, "stake_max", _off(self.stake_max))
        if self.min_leg_odds is not None and self.min_leg_odds != self.min_leg_odds:
            object.__setattr__(self, "min_leg_odds", None)


@dataclass(frozen=True)
class ExactComboSettings(_Common):
    """Tickets made of exactly a set of events (an empty set switches the rule off)."""

    is_sistema: int | None = 0
    event_ids: tuple[str, ...] = ()
    excluded_outcome: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "event_ids", _tuple(self.event_ids))
        object.__setattr__(self, "excluded_outcome", _opt_text(self.excluded_outcome))


@dataclass(frozen=True)
class SingleLiveSettings(_Common):
    """First one-leg ticket per account on considered legs (live flag, competitions, sports, markets)."""

    competitions: tuple[str, ...] = ()
    flg_live: int = 1
    sports: tuple[str, ...] = ("CALCIO",)

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "competitions", _tuple(self.competitions))
        object.__setattr__(self, "sports", norm_list(self.sports))
        if not self.competitions:
            raise ValueError("single_live needs at least one competition")


@dataclass(frozen=True)
class AccumulatorSettings(_Common):
    """Tickets of at least N declared legs with all legs in allowed sports (and competitions)."""

    is_sistema: int | None = 0
    num_eventi_min: int = 3
    sports: tuple[str, ...] = ("CALCIO", "TENNIS")
    competitions: tuple[str, ...] = ()
    min_ticket_odds: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "sports", norm_list(self.sports))
        object.__setattr__(self, "competitions", _tuple(self.competitions))
        object.__setattr__(self, "min_ticket_odds", _off(self.min_ticket_odds))


@dataclass(frozen=True)
class ComboOutcomesSettings(_Common):
    """Won and lost legs of tickets made of exactly a set of events (the set is required)."""

    is_sistema: int | None = 0
    event_ids: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        object.__setattr__(self, "event_ids", _tuple(self.event_ids))
        if not self.event_ids:
            raise ValueError("combo_outcomes needs at least one event id")


_BY_KIND = {
    "exact_combo": ExactComboSettings,
    "single_live": SingleLiveSettings,
    "accumulator": AccumulatorSettings,
    "combo_outcomes": ComboOutcomesSettings,
}

# Settings-table column -> settings field.
_COLUMN_TO_FIELD = {
    "data_vendita_da": "cutoff",
    "is_sistema": "is_sistema",
    "des_stato": "des_stato",
    "cf": "cf",
    "betradar_ids": "event_ids",
    "num_eventi_min": "num_eventi_min",
    "flg_live": "flg_live",
    "manifestazioni": "competitions",
    "sports": "sports",
    "markets": "markets",
    "excluded_outcome": "excluded_outcome",
    "min_leg_odds": "min_leg_odds",
    "min_ticket_odds": "min_ticket_odds",
    "stake_min": "stake_min",
    "stake_max": "stake_max",
}


def settings_from_row(row: Mapping[str, Any]):
    """Build the typed settings of one settings-table row (raises on invalid ones)."""
    kind = (row.get("kind") or "").strip()
    cls = _BY_KIND.get(kind)
    if cls is None:
        raise ValueError(f"unknown promotion kind {kind!r}")
    allowed = {f.name for f in fields(cls)}
    kwargs: dict[str, Any] = {}
    for column, name in _COLUMN_TO_FIELD.items():
        if name not in allowed:
            continue
        v = row.get(column)
        if v is None and name != "min_leg_odds":  # null switches this rule off; the others are off by default
            continue
        kwargs[name] = v
    return cls(**kwargs)


def settings_from_text(kind: str, values: Mapping[str, str]):
    """Settings of a promotion from ``name: text`` entries; an empty text switches a rule off."""
    types = {f.name: str(f.type) for f in fields(_BY_KIND[kind])}
    unknown = sorted(set(values) - set(types))
    if unknown:
        raise ValueError(f"{kind} has no setting {', '.join(unknown)}; it has {', '.join(types)}")

    def read(name: str, text: str) -> Any:
        if types[name].startswith("tuple"):
            return tuple(part for part in text.split(",") if part.strip())
        if not text:
            return None
        return next((convert(text) for kind_, convert in (("int", int), ("float", float)) if types[name].startswith(kind_)), text)

    return _BY_KIND[kind](**{name: read(name, text) for name, text in values.items()})


@dataclass(frozen=True)
class NamedSettings:
    campaign_id: str
    kind: str
    settings: Any = field(default=None)
