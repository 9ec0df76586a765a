"""Constants and business rules used by the jobs. To override a rule set, pass a modified copy."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own date.
DEFAULT_AS_OF = date(2026, 10, 1)
HISTORY_START = date(2002, 1, 1)

# The primary broker reports positions and projected income; the secondary broker reports only positions.
PRIMARY = "primary"
SECONDARY = "secondary"
CASH = "CASH"

EXPENSE = "Expense"
INCOME = "Income"
TRANSFER = "Transfer"
UNMAPPED = "UNMAPPED"
BUDGET_TYPES = (EXPENSE, INCOME)
NO_CATEGORY = "nan"
DEFAULT_BUDGET_LINE = "Others"
YEARS_SHOWN = 5


@dataclass(frozen=True)
class PortfolioRules:
    """Rules for converting broker rows to holdings. Symbols match exactly; fragments are case-insensitive substrings."""

    # Patterns that identify non-holding rows in an export.
    total_symbol: str = "Positions Total"
    footnote_account_fragments: tuple[str, ...] = ("total", "notes", "*")
    pending_symbol_fragments: tuple[str, ...] = ("pending",)

    # Broker-specific symbols for cash.
    primary_cash_symbols: tuple[str, ...] = ("Cash & Cash Investments",)
    income_cash_symbols: tuple[str, ...] = ("NO NUMBER", "NO NUMB")
    secondary_cash_symbols: tuple[str, ...] = ("", "**")
    secondary_cash_fragments: tuple[str, ...] = ("cash", "core", "vteb", "xx")

    # Cash at the secondary broker earns this money-market fund's yield, or the fallback yield if the fund is not held.
    cash_proxy_symbol: str = "SWVXX"
    fallback_cash_yield: float = 0.03

    # (account name substring, account type) pairs. The first match wins, so "Roth IRA" maps to IRA.
    account_types: tuple[tuple[str, str], ...] = (
        ("ira", "IRA"),
        ("roth", "Roth"),
        ("pension", "IRA"),
    )
    default_account_type: str = "Investment"

    cash_allocation: str = "Bond"
    default_allocation: str = "Other/Unmapped"


@dataclass(frozen=True)
class OutlierRules:
    """Outlier thresholds. A transaction's magnitude must exceed both `multiplier` times its category median and `floor`.

    Categories with fewer than `min_count` transactions have too little history, so only `floor` applies.
    """

    types: tuple[str, ...] = BUDGET_TYPES
    multiplier: Decimal = Decimal(8)
    min_count: int = 5
    floor: Decimal = Decimal(2000)


PORTFOLIO_RULES = PortfolioRules()
OUTLIER_RULES = OutlierRules()
