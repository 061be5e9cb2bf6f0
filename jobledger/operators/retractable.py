"""Incremental aggregates with retraction, so update cost is proportional to the size of the change.

Every row has a `sign`: 1 for an insert and -1 for a retraction. Rows become *entries* in an
append-only ledger, and a group's aggregates are derived from the sums of its entries:

- A count is the sum of the signs.
- A mean is stored as a count and a decimal total. Unlike sums of doubles, these cancel exactly.
- A minimum or maximum is taken over the values whose signs do not sum to zero.
- A distinct count also tracks a count per value, and adds a separate entry whenever one of those
  counts changes from or to zero. Reading it therefore never requires the individual values.

All sums are partially aggregated before the shuffle, so groups can be arbitrarily skewed.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobledger.operators.joins import join_on, prefilter_by_keys

SIGN = "sign"

# Amounts below 10^12 are summed as decimals, and the total can hold 10^16 of them. Larger amounts,
# infinities and NaN are counted per distinct value instead.
_IS_DECIMAL_SAFE = "abs({x}) < 1e12"
_TOTAL_TYPE = "decimal(38, 10)"


@dataclass(frozen=True)
class _AggregateSpec:
    """SQL templates for an aggregate: `{x}` is its input and `{own}` filters to its ledger entries."""

    figure: str = "coalesce(sum(weight) {own}, 0)"
    result_type: str = "long"
    label: str = "NULL"
    value: str = "NULL"
    total: str = "NULL"

    def entry(self, name: str) -> str:
        fields = (
            f"'{name}' AS measure, string({self.label}) AS label, double({self.value}) AS value, "
            f"bigint({SIGN}) AS weight, CAST({SIGN} * double({self.total}) AS {_TOTAL_TYPE}) AS total"
        )
        return f"if({name} IS NULL, NULL, struct({fields.format(x=name)}))"


_COUNT = _AggregateSpec()
_DISTINCT = _AggregateSpec(label="{x}")
_MIN = _AggregateSpec("min(value) {own}", "double", value="{x}")
_MAX = _AggregateSpec("max(value) {own}", "double", value="{x}")
_MEAN = _AggregateSpec(
    "sum(coalesce(double(total), value * weight)) {own} / sum(weight) {own}",
    "double",
    value=f"if({_IS_DECIMAL_SAFE}, NULL, {{x}})",
    total=f"if({_IS_DECIMAL_SAFE}, {{x}}, NULL)",
)


class RetractableAggregates:
    """Builder for aggregates per `key` over rows matching `where`. Names must be plain identifiers."""

    def __init__(self, key: str, where: Column):
        self.key, self._where = key, where
        self._kinds: dict[str, _AggregateSpec] = {}
        self._inputs: dict[str, Column] = {}

    def count(self, name: str) -> Self:
        """Add a row count."""
        return self._with(name, _COUNT, F.lit(1))

    def distinct(self, name: str, column: Column) -> Self:
        """Add a count of distinct non-null strings."""
        return self._with(name, _DISTINCT, column)

    def mean(self, name: str, column: Column) -> Self:
        """Add a mean of the non-null values, each rounded to ten decimal places."""
        return self._with(name, _MEAN, column)

    def least(self, name: str, column: Column) -> Self:
        """Add a minimum. Each distinct value needs a ledger entry, so round first if possible."""
        return self._with(name, _MIN, column)

    def greatest(self, name: str, column: Column) -> Self:
        """Add a maximum, stored the same way as `least`."""
        return self._with(name, _MAX, column)

    def ledger_schema(self, input_schema: StructType) -> StructType:
        """Return the output schema of `entries` for the given input schema."""
        entry_ddl = f"measure string, label string, value double, weight long, total {_TOTAL_TYPE}"
        return StructType([input_schema[self.key], *StructType.fromDDL(entry_ddl)])

    def figures_schema(self, input_schema: StructType) -> StructType:
        """Return the output schema of `figures` for the given input schema."""
        aggregates_ddl = ", ".join(
            f"{name} {spec.result_type}" for name, spec in self._kinds.items()
        )
        return StructType([input_schema[self.key], *StructType.fromDDL(aggregates_ddl)])

    def entries(self, df: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
        """Return the entries to append to `ledger` (empty by default) for the signed rows in `df`.

        Rows that cancel out produce no entries.
        """
        entry_structs = ", ".join(
            spec.entry(name) for name, spec in self._kinds.items()
        )
        inputs = df.filter(self._where).withColumns(self._inputs)
        row_entries = inputs.selectExpr(self.key, f"inline(array({entry_structs}))")
        net_entries = self._summed(row_entries)
        prior_weight = "0"
        if ledger is not None:
            label_keys = [self.key, "measure", "label"]
            has_label = "label IS NOT NULL"
            prior_entries = prefilter_by_keys(
                ledger.filter(has_label), row_entries.filter(has_label), label_keys
            )
            prior_entries = prior_entries.groupBy(*label_keys).agg(
                F.expr("sum(weight) AS earlier")
            )
            net_entries = join_on(
                net_entries, prior_entries, label_keys, "left", nulls_match=True
            )
            prior_weight = "coalesce(earlier, 0)"

        distinct_delta = f"bigint(signum({prior_weight} + weight) - signum({prior_weight})) AS weight"
        distinct_entry = (
            f"if(label IS NULL, NULL, struct(NULL AS label, {distinct_delta}))"
        )
        inline_expr = f"inline(array(struct(label, weight), {distinct_entry}))"
        return self._summed(
            net_entries.selectExpr(self.key, "measure", "value", "total", inline_expr)
        )

    def figures(self, ledger: DataFrame) -> DataFrame:
        """Return the key and aggregate values for each ledger group that still has rows."""
        agg_exprs = [
            F.expr(spec.figure.format(own=f"FILTER (WHERE measure = '{name}')")).alias(
                name
            )
            for name, spec in self._kinds.items()
        ]
        return (
            self._summed(ledger.filter("label IS NULL"))
            .groupBy(self.key)
            .agg(*agg_exprs)
        )

    def _with(self, name: str, spec: _AggregateSpec, column: Column) -> Self:
        self._kinds[name], self._inputs[name] = spec, column
        return self

    def _summed(self, entries: DataFrame) -> DataFrame:
        return (
            entries.filter("weight IS NOT NULL")
            .groupBy(self.key, "measure", "label", "value")
            .agg(F.expr("sum(weight) AS weight"), F.expr("sum(total) AS total"))
            .filter("weight != 0 OR total != 0")
        )
