"""Staging layer that builds the warehouse tables as lazy DataFrames over the exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import union_all
from tallyhouse.operators.constraints import (
    IS_ACCEPTED,
    MALFORMED,
    PRIMARY_KEY,
    REASONS,
    Check,
    PrimaryKey,
    enforce_constraints,
)
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.csv_files import RAW_RECORD
from tallyhouse.sources.exports import Exports
from tallyhouse.warehouse.tables import TABLES, TableSpec
from tallyhouse.warehouse.views import VIEWS

# A written parent table above this row count is never broadcast, regardless of compressed size.
MAX_LOOKUP_ROWS = 10_000


class Staging:
    """Builds each table in two stages: cleaning and constraint validation.

    Foreign keys are validated against a lazy query for the parent's accepted keys, which reads
    only its key and constrained columns. Once the parent is written, its files are read instead.
    """

    def __init__(
        self,
        exports: Exports,
        period: Period = ANALYSIS_PERIOD,
        tables: Mapping[str, TableSpec] = TABLES,
    ) -> None:
        self.exports = exports
        self.tables = tables
        self._period = period
        self._cleaned: dict[str, DataFrame] = {}
        self._accepted_keys: dict[str, DataFrame] = {}
        self._large_written: set[str] = set()

    def _clean(self, name: str, source_df: DataFrame) -> DataFrame:
        spec = self.tables[name]
        return spec.clean(source_df, self._period) if spec.clean else source_df

    def cleaned(self, name: str) -> DataFrame:
        """Return a cleaned table before constraint validation, or a view over such tables."""
        if name in VIEWS:
            return VIEWS[name](self.cleaned)
        if name not in self._cleaned:
            self._cleaned[name] = self._clean(
                name, self.exports[self.tables[name].export]
            )
        return self._cleaned[name]

    def checked(self, name: str, source_df: DataFrame | None = None) -> DataFrame:
        """Return the cleaned rows and any malformed records with their rejection `reasons`.

        To collect metrics on the input rows, pass the observed export as `source_df`.
        """
        spec = self.tables[name]
        cleaned = (
            self.cleaned(name) if source_df is None else self._clean(name, source_df)
        )
        if spec.unique_once_cleaned:
            key_rules = [
                Check(PRIMARY_KEY, f"{column} IS NOT NULL") for column in spec.key
            ]
        else:
            key_rules = [PrimaryKey(spec.key)]
        rules = [*key_rules, *spec.rules]
        checked = enforce_constraints(
            cleaned, rules, self.accepted_keys, self._large_written
        )
        if (malformed := self.exports.malformed(spec.export)) is None:
            return checked
        reasons = F.array(F.lit(MALFORMED)).alias(REASONS)
        return union_all([checked, malformed.select(*spec.key, reasons, RAW_RECORD)])

    def accepted_keys(self, name: str) -> DataFrame:
        """Return the keys of the rows to load: those with a unique key and no violations."""
        if name not in self._accepted_keys:
            spec = self.tables[name]
            self._accepted_keys[name] = (
                enforce_constraints(self.cleaned(name), spec.rules, self.accepted_keys)
                .groupBy(*spec.key)
                .agg(F.expr(f"count(*) = 1 AND every({IS_ACCEPTED}) AS accepted"))
                .filter("accepted")
                .select(*spec.key)
            )
        return self._accepted_keys[name]

    def use_written(self, name: str, loaded_df: DataFrame, rows: int) -> None:
        """Take a table's accepted keys from its `loaded` rows instead of checking them again."""
        self._accepted_keys[name] = loaded_df.select(*self.tables[name].key)
        if rows > MAX_LOOKUP_ROWS:
            self._large_written.add(name)
