"""Fixed lookup values of the financials domain.

These lists are part of the data contract of the filings feed: the ten
catalogued concept/unit pairs that are ingested, their short labels, and the
metrics that may legitimately be negative.
"""

from __future__ import annotations

# The catalogued company-facts concepts: (concept name, short label, unit).
CONCEPTS: list[tuple[str, str, str]] = [
    ("RevenueFromContractWithCustomerExcludingAssessedTax", "Revenue", "USD"),
    ("NetIncomeLoss", "Net Income", "USD"),
    ("EarningsPerShareDiluted", "EPS (Diluted)", "USD/shares"),
    ("Assets", "Total Assets", "USD"),
    ("Liabilities", "Total Liabilities", "USD"),
    ("StockholdersEquity", "Stockholders Equity", "USD"),
    ("OperatingIncomeLoss", "Operating Income", "USD"),
    ("GrossProfit", "Gross Profit", "USD"),
    ("CashAndCashEquivalentsAtCarryingValue", "Cash and Equivalents", "USD"),
    ("ResearchAndDevelopmentExpense", "R&D Expense", "USD"),
]

REVENUE_CONCEPT = "RevenueFromContractWithCustomerExcludingAssessedTax"
NET_INCOME_CONCEPT = "NetIncomeLoss"

# Metrics allowed to hold negative values in the non-negative data test.
NEGATIVE_ALLOWED_METRICS: list[str] = [
    "NetIncomeLoss",
    "EarningsPerShareDiluted",
    "OperatingIncomeLoss",
    "GrossProfit",
    "EarningsPerShareBasic",
    "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
]

# Staleness thresholds in hours for the two fact marts.
FINANCIALS_STALE_HOURS = 168.0
WEATHER_STALE_HOURS = 2.0

# Alert cooldown in minutes.
ALERT_COOLDOWN_MINUTES = 60

# Topics of the message bus.
FILINGS_TOPIC = "filings-flat"
FORECAST_TOPIC = "forecast-hourly"

# Default as-of time of report and monitoring queries.
DEFAULT_AS_OF = "2026-03-30 00:00:00"

# Default run id of a manually triggered publish.
DEFAULT_RUN_ID = "manual__2026-03-30T00:00:00+00:00"

# Model defaults of the anomaly job.
CONTAMINATION = 0.05
N_ESTIMATORS = 100
SEED = 42
FEATURES = ["revenue_yoy_pct", "net_income_yoy_pct"]
