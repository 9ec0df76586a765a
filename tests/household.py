"""Test data for a synthetic household whose figures can be verified by hand."""

POSITIONS = """"Positions for all accounts as of 03/31/2026"

Joint_Brokerage ...111
"Symbol","Description","Qty (Quantity)","Mkt Val (Market Value)","Cost Basis"
"AAA","ALPHA FUND","100","$10,000.00","$8,000.00"
"SWVXX","MONEY FUND","5,000","$5,000.00","$5,000.00"
"Cash & Cash Investments","--","--","$1,000.00","--"
"Positions Total","--","--","$16,000.00","$13,000.00"

Roth IRA ...222
"Symbol","Description","Qty (Quantity)","Cost Basis","Mkt Val (Market Value)"
"AAA","ALPHA FUND","100","$0.00","$10,000.00"
"BBB","BETA CORP","-10","N/A","($500.00)"
"""
INCOME = """"Estimated income, next 12 months"
"Account Name","Symbol","Transaction Amount"
"Joint Brokerage ","AAA","$100.00"
"Joint Brokerage","AAA","$100.00"
"Joint Brokerage","SWVXX","$200.00"
"Joint Brokerage","NO NUMBER","$5.00"
"ROTH IRA","AAA","$300.00"
"ROTH IRA","BBB","($7.00)"
"ROTH IRA","ZZZ","$99.00"
"""
SECONDARY_POSITIONS = """Account Number,Account Name,Symbol,Description,Quantity,Current Value,Cost Basis Total
X1,Work Pension,AAA,ALPHA FUND,40,"$4,000.00","$3,000.00",
X1,Work Pension,MMFXX**,SWEEP,,"$2,000.00",,
X1,Work Pension,CCC,GAMMA INC,5,$500.00,$600.00,
X1,Work Pension,Pending Activity,,,$50.00,,
X2,College Plan,AAA,ALPHA FUND,1,$100.00,$90.00,

"Figures are for information only"
"""
TRANSACTIONS = """Date,Account,Description,Category,Amount
2026-01-05,Card,Market,Groceries,-300.00
2026-01-31,Card,Market, Groceries ,-300.00
2026-02-07,Card,Market,Groceries,-300.00
2026-02-14,Card,Bulk order,Groceries,-2400.00
2026-03-01,Card,Banquet,Groceries,-2400.01
2026-01-10,Card,Cafe,Restaurants,-80.00
2026-01-12,Card,Cafe refund,Restaurants,20.00
2026-02-01,Checking,Power,utilities,-150.00
2026-02-20,Card,Telescope,Hobbies,-2000.00
2026-01-15,Checking,Payroll,Paychecks,10000.00
2026-03-31,Savings,Interest,Interest,25.00
2026-01-20,Checking,To savings,Transfers,-9000.00
2026-03-03,Card,Unknown shop,Mystery,-3000.00
"""
DOWNLOADS = {
    "primary": ("All-Accounts-Positions-2026-03-31.csv", POSITIONS),
    "income": ("XXXX111_InvestmentIncome_20260331-1.CSV", INCOME),
    "secondary": ("Portfolio_Positions_Mar-31-2026.csv", SECONDARY_POSITIONS),
    "transactions": ("my transactions (1).csv", TRANSACTIONS),
}
SHEETS = {
    "Expense": {
        "Groceries": "5000",
        "Dining": "500",
        "Utilities": "1500",
        "Travel": "1000",
        "Others": None,
    },
    "Income": {"Salary": "10000", "Others": "0"},
}
TYPES = dict.fromkeys(
    ["Groceries", "Restaurants", "utilities", "Hobbies", "Medical"], "Expense"
)
TYPES |= {"Paychecks": "Income", "Interest": "Income", "Transfers": "Transfer"}
ALLOCATIONS = {"AAA": "large-cap", "BBB": "LARGE-CAP", "SWVXX": "bond", "CASH": "cash"}
ALIASES = {"Restaurants": "Dining", "Paychecks": "Salary"}


def drop_folder(household, day=1, only=tuple(DOWNLOADS), **contents):
    """Build `inbox_files` rows for a household's downloads on a day in April 2026, with optional content overrides."""
    return [
        (
            household * 1000 + day * 10 + n,
            household,
            name.replace("1", str(day)),
            f"2026-04-{day:02}",
            contents.get(kind, text),
        )
        for n, (kind, (name, text)) in enumerate(DOWNLOADS.items())
        if kind in only
    ]


def build_reference_tables(*households):
    """Build the lookup tables and budget sheets, with identical data for each household."""
    rows = {
        sheet: [("Line", "2025"), *lines.items(), ("Total", "=SUM(B2:B9)")]
        for sheet, lines in SHEETS.items()
    }
    return {
        "category_types": [(*entry, n) for n, entry in enumerate(TYPES.items())],
        "allocation_map": [(*entry, n) for n, entry in enumerate(ALLOCATIONS.items())],
        "account_filters": [(household, "pension") for household in households],
        "budget_aliases": [
            (h, n, *entry)
            for h in households
            for n, entry in enumerate(ALIASES.items())
        ],
        "budget_sheets": [
            (h, sheet, n, row)
            for h in households
            for sheet in rows
            for n, row in enumerate(rows[sheet], 1)
        ],
    }


def loaded_export(household, exported_at="2026-04-01", text=TRANSACTIONS):
    """Convert the text of a transactions CSV into `bank_transactions` rows."""
    lines = text.splitlines()[1:]
    return [
        (household, "transactions.csv", exported_at, n, *line.split(","))
        for n, line in enumerate(lines, 1)
    ]
