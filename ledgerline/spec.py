"""Declarative specs for raw tables: declared columns, value ranges and keys.

The validators in :mod:`ledgerline.operators.validate` work on any table
described by these specs; :mod:`ledgerline.model` is one configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from .functions.parse import is_missing, is_nan_text, parse_integer, parse_number, parse_year_month

TEXT = "text"
INTEGER = "integer"
NUMBER = "number"
YEAR_MONTH = "year_month"

# Spark type each declared kind is typed into.
SPARK_TYPES = {TEXT: "string", INTEGER: "bigint", NUMBER: "double", YEAR_MONTH: "date"}


@dataclass(frozen=True)
class ColumnSpec:
    """A declared column: its name and the kind of value it must hold."""

    name: str
    kind: str = TEXT

    def missing(self, raw: Column, stripped: Column) -> Column:
        """True when the raw value counts as missing (NaN included for numbers).

        ``stripped`` is the raw text without surrounding white space.
        """
        test = is_missing(raw, stripped)
        if self.kind == NUMBER:
            test = test | is_nan_text(stripped)
        return test

    def parse(self, raw: Column, stripped: Column) -> Column:
        """Typed value; null when unparsable. Text stays exactly as written."""
        if self.kind == INTEGER:
            return parse_integer(stripped)
        if self.kind == NUMBER:
            return parse_number(stripped)
        if self.kind == YEAR_MONTH:
            return parse_year_month(stripped)
        return raw

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class RangeRule:
    """A bound on a typed column. ``inclusive`` bounds pass at the limit."""

    column: str
    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True

    def checks(self, value: Column) -> list[tuple[str, Column]]:
        """Ordered (error type, violated) pairs: the minimum before the maximum.

        A null value violates nothing here; enforcement has already rejected it.
        """
        out: list[tuple[str, Column]] = []
        if self.minimum is not None:
            low = F.lit(self.minimum)
            out.append(("MIN_VIOLATION", value < low if self.inclusive else value <= low))
        if self.maximum is not None:
            high = F.lit(self.maximum)
            out.append(("MAX_VIOLATION", value > high if self.inclusive else value >= high))
        return out


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its name, declared columns in check order, and range rules."""

    name: str
    columns: tuple[ColumnSpec, ...]
    ranges: tuple[RangeRule, ...] = field(default_factory=tuple)
    primary_key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)
