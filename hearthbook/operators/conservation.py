"""Accounting for every line and dollar of a job: what comes in is either left out by a rule or is in the result.

A job's tables are measured while they are being written, by `DataFrame.observe`, which reads nothing a second time.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal, localcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    try_sum,
    when,
    xxhash64,
)

from hearthbook.functions.numbers import as_money, null_if_any_null, total
from hearthbook.rules import EXPENSE
from hearthbook.sources.inbox import OK
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.scratch import materialize

IN, LEFT_OUT, OUT = SIDES = ("in", "left_out", "out")
VALUE = "value"
INCOME = "income"
REPORT = "report"
LEDGER = "ledger"
METRIC_COLUMNS = (
    "lines_in",
    "amount_in",
    "lines_left_out",
    "amount_left_out",
    "amount_out",
)

_WIDE_MONEY_TYPE = "decimal(28,2)"
_MAX_DECIMAL_PRECISION = 38
_HOUSEHOLD_HASH_MODULUS = 999_983
# A double holds every cent only below this.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


class ControlTotal(NamedTuple):
    """What each row of a table adds to one side of a flow. A null amount is one that was too large to hold."""

    flow: str
    side: str
    amount: Column
    lines: Column | int = 0
    where: Column | bool = True

    def figures(self) -> tuple[Column, Column]:
        lines, amount = (
            when(lit(self.where), figure).otherwise(0)
            for figure in (self.lines, self.amount)
        )
        return lines.cast("bigint"), amount.try_cast(_WIDE_MONEY_TYPE)

    def entry(self) -> Column:
        fields = f"struct<flow: string, side: string, lines: bigint, amount: {_WIDE_MONEY_TYPE}>"
        return when(
            lit(self.where),
            struct(lit(self.flow), lit(self.side), *self.figures()).cast(fields),
        )


def portfolio_control_totals() -> dict[str, list[ControlTotal]]:
    """Market `value` and reported `income`, from the broker files to the snapshot."""
    flow = col("flow")
    credited = col("reported_income")
    return {
        "position_lines": [ControlTotal(VALUE, IN, col("market_value"), 1)],
        "payments": [ControlTotal(INCOME, IN, col("annual_income"), col("payments"))],
        "left_out": [
            ControlTotal(name, LEFT_OUT, col("amount"), col("lines"), flow == name)
            for name in (VALUE, INCOME)
        ],
        "holdings": [
            ControlTotal(VALUE, OUT, col("market_value")),
            ControlTotal(
                INCOME, OUT, when(F.abs(credited) < _MAX_EXACT_DOUBLE_AMOUNT, credited)
            ),
        ],
    }


def loaded_portfolio_control_totals() -> dict[str, list[ControlTotal]]:
    """Market `value`, from the current positions among the loaded exports to the snapshot."""
    value = col("market_value")
    return {
        "current_positions": [ControlTotal(VALUE, IN, value, 1)],
        "holdings": [ControlTotal(VALUE, OUT, value)],
    }


def budget_control_totals() -> dict[str, list[ControlTotal]]:
    """The transactions' amounts, from the download to the `report`'s grand total and to the `ledger`."""
    lines, in_year, net, year_total, amount = map(
        col, ("txn_count", "in_year_count", "net", "total", "amount")
    )
    downloaded = col("amount"), col("line_count") - 1, col("status") == OK
    banks_sign = when(col("txn_type") == EXPENSE, -amount).otherwise(amount)
    return {
        "checked": [
            ControlTotal(REPORT, IN, *downloaded),
            ControlTotal(LEDGER, IN, *downloaded),
        ],
        # The ledger leaves out all of the pivot, less the categories that find a budget line.
        "pivot": [
            ControlTotal(REPORT, LEFT_OUT, net - year_total, lines - in_year),
            ControlTotal(LEDGER, LEFT_OUT, net, lines),
        ],
        "resolved": [
            ControlTotal(LEDGER, LEFT_OUT, -year_total, -in_year, isnotnull("row_no"))
        ],
        "summary": [
            ControlTotal(REPORT, OUT, year_total, where=col("level") == "total")
        ],
        "updated_ledger": [ControlTotal(LEDGER, OUT, banks_sign, where=col("updated"))],
    }


def backfill_control_totals() -> dict[str, list[ControlTotal]]:
    """The amounts of the current transactions among the loaded exports, on their way to the `ledger`."""
    every = budget_control_totals()
    tables = ("pivot", "resolved", "updated_ledger")
    tallies = {
        name: [tally for tally in every[name] if tally.flow == LEDGER]
        for name in tables
    }
    tallies["pivot"].append(ControlTotal(LEDGER, IN, col("net"), col("txn_count")))
    return tallies


@dataclass
class Audit:
    """The measurements of one run. `tallies` names the tables that count; all others pass through unmeasured."""

    tallies: Mapping[str, Sequence[ControlTotal]] = field(default_factory=dict)
    _tables: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _observations: dict[str, Observation] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def flows(self) -> list[str]:
        return list(
            dict.fromkeys(
                tally.flow for tallies in self.tallies.values() for tally in tallies
            )
        )

    def watch(self, name: str, table: DataFrame) -> DataFrame:
        """The table, measured by the write that must follow."""
        if name not in self.tallies:
            return table
        factor = (
            pmod(xxhash64("household_id"), lit(_HOUSEHOLD_HASH_MODULUS)) + 1
        ).cast("decimal(6,0)")
        measures = [
            struct(F.sum(lines), try_sum(amount), try_sum(amount * factor)).alias(
                str(number)
            )
            for number, (lines, amount) in enumerate(
                tally.figures() for tally in self.tallies[name]
            )
        ]
        self._tables[name], self._observations[name] = table, Observation()
        return table.observe(self._observations[name], *measures)

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """`materialize` the table, and measure it on the way."""
        self._tables[name] = stored = materialize(self.watch(name, table))
        return stored

    def totals(self) -> list[tuple]:
        """Per flow: its name, its `FIGURES` over all households, and whether it balances. This starts no job.

        The amounts are also summed with a factor per household, which shows money that went to the wrong one.
        """
        sums = {flow: defaultdict(int) for flow in self.flows}
        with localcontext(prec=_MAX_DECIMAL_PRECISION):
            for name, tallies in self.tallies.items():
                for tally, measured in zip(
                    tallies, self._observations[name].get.values()
                ):
                    lines, amount, weighted = (figure or 0 for figure in measured)
                    figures, sign = sums[tally.flow], 1 if tally.side == IN else -1
                    figures[f"lines_{tally.side}"] += lines
                    figures[f"amount_{tally.side}"] += Decimal(amount)
                    figures["missing"] += sign * amount
                    figures["misplaced"] += sign * weighted
        return [
            (
                flow,
                *[figures[name] for name in METRIC_COLUMNS],
                not figures["missing"] and not figures["misplaced"],
            )
            for flow, figures in sums.items()
        ]

    def accounts(self, households: DataFrame) -> DataFrame:
        """The `FIGURES` per household and flow, from another pass over the tables. The given ones have zeros at least.

        `balanced` is null where a figure is too large for the money type.
        """

        def entries(table: DataFrame, tallies: Sequence[ControlTotal]) -> DataFrame:
            return table.select(
                "household_id", inline(array(*map(ControlTotal.entry, tallies)))
            ).dropna(subset="flow")

        def on_side(side: str, name: str) -> Column:
            return when(col("side") == side, col(name)).otherwise(0)

        opening = entries(
            households, [ControlTotal(flow, IN, lit(0)) for flow in self.flows]
        )
        booked = union_by_name(
            opening,
            *[
                entries(self._tables[name], tallies)
                for name, tallies in self.tallies.items()
            ],
        )
        amounts = {side: on_side(side, "amount") for side in SIDES}
        sums = booked.groupBy("household_id", "flow").agg(
            *[F.sum(on_side(side, "lines")).alias(f"lines_{side}") for side in SIDES],
            *[
                null_if_any_null(amount, total(amount)).alias(f"amount_{side}")
                for side, amount in amounts.items()
            ],
        )
        balanced = col("amount_in") == as_money(
            col("amount_left_out") + col("amount_out")
        )
        return sums.select(
            "household_id", "flow", *METRIC_COLUMNS, balanced.alias("balanced")
        )
