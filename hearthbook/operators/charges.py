"""Detect duplicate charges, recurring charges, transfers and spending trends in a household's transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    lag,
    lit,
    max_by,
    month,
    row_number,
    sequence,
    when,
    year,
)

from hearthbook.functions.numbers import as_money, safe_percent, total
from hearthbook.functions.text import payee
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY, charges, in_year
from hearthbook.rules import EXPENSE, TRANSFER
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize


def duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Find charges with the same date, account, description and amount; `excess` is the cost of the extra copies."""
    duplicate_key = ("txn_date", "account", "description", "amount")
    groups = (
        charges(transactions)
        .dropna(subset=["account", "description"])
        .groupBy(*HOUSEHOLD_YEAR_KEY, *duplicate_key)
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("copies"))
    )
    excess = as_money((1 - col("copies")) * col("amount")).alias("excess")
    return groups.filter(col("copies") > 1).select(
        *HOUSEHOLD_YEAR_KEY, "first_line_no", *duplicate_key, "copies", excess
    )


def recurring_charges(
    transactions: DataFrame,
    min_charge_days: int = 4,
    monthly_gap_range: tuple[int, int] = (26, 35),
    min_monthly_percent: int = 80,
) -> DataFrame:
    """Find the payees that charge a household about once a month.

    Charges are summed per day first, so each window partition holds at most one row per calendar day.
    """
    daily_spend = (
        charges(transactions)
        .filter(col("description").rlike(r"\p{L}"))
        .groupBy("household_id", payee("description").alias("payee"), "txn_date")
        .agg(total(-col("amount")).alias("spend"))
    )
    previous_date = lag("txn_date").over(
        Window.partitionBy("household_id", "payee").orderBy("txn_date")
    )
    payee_stats = (
        daily_spend.withColumn("gap", datediff("txn_date", previous_date))
        .groupBy("household_id", "payee")
        .agg(
            count("*").alias("charge_days"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            total("spend").alias("total_spend"),
            max_by("spend", "txn_date").alias("last_spend"),
            count_if(col("gap").between(*monthly_gap_range)).alias("monthly_gaps"),
        )
    )
    is_monthly = (
        col("monthly_gaps") * 100 >= (col("charge_days") - 1) * min_monthly_percent
    )
    return payee_stats.filter(
        (col("charge_days") >= min_charge_days) & is_monthly
    ).drop("monthly_gaps")


def match_transfers(transactions: DataFrame, max_days: int = 3) -> DataFrame:
    """Match each outgoing transfer to an incoming one of the same amount in another account within `max_days`.

    Two rows match if each is the other's nearest candidate, with ties broken by lowest `line_no`. Among transfers
    with the same date and amount, only the first line of each of the first two accounts can be a nearest candidate.
    Only those rows are joined, which bounds the join fan-out however many equal transfers there are.
    """
    transfers = materialize(
        in_year(transactions, TRANSFER)
        .filter(col("amount") != 0)
        .select(*HOUSEHOLD_YEAR_KEY, "line_no", "txn_date", "amount", "account")
    )
    group_key = ["household_id", "amount", "txn_date"]
    eligible = (
        transfers.dropna(subset="account")
        .groupBy(*group_key, "account")
        .agg(F.min("line_no").alias("line_no"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_key).orderBy("line_no")),
        )
        .filter(col("place") <= 2)
    )
    outflows = (
        eligible.filter(col("amount") < 0)
        .withColumn("days_between", explode(sequence(lit(0), lit(max_days))))
        .withColumn("arrival_date", date_add("txn_date", "days_between"))
    )
    inflows = eligible.filter(col("amount") > 0).select(
        "household_id",
        (-col("amount")).alias("amount"),
        col("txn_date").alias("arrival_date"),
        col("account").alias("arrival_account"),
        col("line_no").alias("match_line_no"),
    )
    candidates = outflows.join(
        inflows, ["household_id", "amount", "arrival_date"]
    ).filter(col("account") != col("arrival_account"))
    inflow_window = Window.partitionBy(
        "household_id", "amount", "arrival_date", "match_line_no"
    )
    outflow_window = Window.partitionBy("household_id", "txn_date", "line_no")
    matches = (
        candidates.withColumn(
            "arrival_choice",
            row_number().over(inflow_window.orderBy("days_between", "line_no")),
        )
        .withColumn(
            "departure_choice",
            row_number().over(outflow_window.orderBy("days_between", "match_line_no")),
        )
        .filter((col("arrival_choice") == 1) & (col("departure_choice") == 1))
        .select(
            "household_id",
            "txn_date",
            "line_no",
            "arrival_date",
            "match_line_no",
            "days_between",
        )
    )
    outgoing = transfers.filter(col("amount") < 0).join(
        matches, ["household_id", "txn_date", "line_no"], "left"
    )
    match_year = year("arrival_date").alias("match_year")
    return outgoing.select(
        *HOUSEHOLD_YEAR_KEY,
        "line_no",
        "txn_date",
        "amount",
        match_year,
        "match_line_no",
        "days_between"
    )


def year_to_date_comparison(transactions: DataFrame) -> DataFrame:
    """Compare each category's year-to-date spending with the same period of the prior year.

    The period ends on the date of the household's latest transaction.
    """
    cutoffs = materialize(
        in_year(transactions)
        .groupBy("household_id")
        .agg(F.max("txn_date").alias("cutoff"))
    )
    txn_mmdd, cutoff_mmdd = (
        month(name) * 100 + dayofmonth(name) for name in ("txn_date", "cutoff")
    )
    years_back = year("cutoff") - col("year")
    ytd_expenses = join_lookup(
        in_year(transactions, EXPENSE),
        cutoffs,
        ["household_id"],
        "inner",
        where=(years_back <= 1) & (txn_mmdd <= cutoff_mmdd),
    )
    spending = ytd_expenses.groupBy("household_id", "category", "cutoff").agg(
        total(when(years_back == 0, -col("amount"))).alias("current_spend"),
        total(when(years_back == 1, -col("amount"))).alias("prior_spend"),
    )
    difference = as_money(col("current_spend") - col("prior_spend"))
    return spending.withColumns(
        {
            "difference": difference,
            "change_pct": safe_percent(difference, col("prior_spend")),
        }
    )
