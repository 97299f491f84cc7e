"""Company reports beyond the model's features: quarters, ratios and one record per registrant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.catalog import NET_INCOME_CONCEPT, REVENUE_CONCEPT
from quarry.functions.identifiers import pad_cik
from quarry.operators.features import latest_value

# Ratio: (metric above the line, metric below it).
RATIOS = {
    "gross_margin": ("GrossProfit", REVENUE_CONCEPT),
    "operating_margin": ("OperatingIncomeLoss", REVENUE_CONCEPT),
    "net_margin": (NET_INCOME_CONCEPT, REVENUE_CONCEPT),
    "research_share": ("ResearchAndDevelopmentExpense", REVENUE_CONCEPT),
    "return_on_assets": (NET_INCOME_CONCEPT, "Assets"),
    "return_on_equity": (NET_INCOME_CONCEPT, "StockholdersEquity"),
    "liabilities_to_equity": ("Liabilities", "StockholdersEquity"),
    "cash_to_liabilities": ("CashAndCashEquivalentsAtCarryingValue", "Liabilities"),
}

UNKNOWN_NAME = "Unknown"


def company_ratios(fct: DataFrame) -> DataFrame:
    """Ratios of annual figures per (ticker, fiscal_year), from the fact mart.

    Each figure is the one with the latest period end, then filing. A ratio is
    NULL if a figure is missing or the divisor is 0; years without any ratio are
    left out. All figures of a year come from one aggregation.
    """
    metrics = sorted({m for pair in RATIOS.values() for m in pair})
    rows = fct.filter(F.col("fiscal_year").isNotNull() & F.col("value").isNotNull()).withColumn("metric", F.lower("metric"))
    figures = rows.filter(F.col("metric").isin([m.lower() for m in metrics])).groupBy("ticker", "fiscal_year").agg(
        *[latest_value(m.lower()).alias(m) for m in metrics]
    )
    ratios = figures.select(
        "ticker", "fiscal_year", *[F.try_divide(F.col(top), F.col(below)).alias(name) for name, (top, below) in RATIOS.items()]
    )
    return ratios.filter(F.coalesce(*RATIOS).isNotNull())


def quarterly_results(stg: DataFrame) -> DataFrame:
    """Revenue and net income per quarter, with growth on the year before and totals of four quarters.

    The frame of a fact tells whether it covers a quarter or a year. Companies
    report no fourth quarter of its own in annual filings: it is the year less
    the three reported quarters before. Months are numbered through, so that the
    figure of so many months earlier is found by a window over a range of one month.
    """
    quarter, year = F.col("frame").rlike(r"^CY[0-9]{4}Q[1-4]\z"), F.col("frame").rlike(r"^CY[0-9]{4}\z")
    wanted = [REVENUE_CONCEPT.lower(), NET_INCOME_CONCEPT.lower()]
    facts = stg.withColumn("metric", F.lower("metric")).filter(
        F.col("metric").isin(wanted) & F.col("period_end").isNotNull() & F.col("value").isNotNull() & (quarter | year)
    )
    order = F.struct("period_end", "filed_date", "value")
    month = (F.year("period_end") * 12 + F.month("period_end")).alias("month")
    figures = facts.groupBy("ticker", "metric", month, F.last_day("period_end").alias("quarter_end")).agg(
        F.max_by(F.when(quarter, F.col("value")), F.when(quarter, order)).alias("reported"),
        F.max_by(F.when(year, F.col("value")), F.when(year, order)).alias("whole_year"),
    )
    months = Window.partitionBy("ticker", "metric").orderBy("month")

    def earlier(column: str, n: int) -> Column:
        return F.max(column).over(months.rangeBetween(-n, -n))

    rest = F.col("whole_year") - earlier("reported", 3) - earlier("reported", 6) - earlier("reported", 9)
    quarters = figures.withColumn("rest", rest).withColumn("value", F.coalesce("reported", "rest"))
    return quarters.select(
        "ticker", "metric", "quarter_end", "value", F.col("reported").isNull().alias("derived"),
        (F.try_divide(F.col("value"), earlier("value", 12)) - 1).alias("yoy_growth"),
        (F.col("value") + earlier("value", 3) + earlier("value", 6) + earlier("value", 9)).alias("trailing_year"),
    ).filter(F.col("value").isNotNull())


def company_master(fct: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per registrant of the fact mart: current and former names, tickers and years.

    ``directory`` has one row per ticker with its padded ``cik``. The current name
    is that of the latest filing that has a name. Rows are reduced to one per
    registrant and name, and per registrant and ticker, before they are gathered.
    """
    rows = fct.withColumn("cik", pad_cik("cik")).withColumn(
        "name", F.when(~F.col("entity_name").isin("", UNKNOWN_NAME), F.col("entity_name"))
    )
    names = rows.groupBy("cik", "name").agg(
        F.max(F.struct("filed_date", "fiscal_year")).alias("latest"),
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.collect_set(F.upper("ticker")).alias("tickers"),
    )
    known = F.when(F.col("name").isNotNull(), F.struct("latest", "name"))
    companies = names.groupBy("cik").agg(
        F.collect_list(known).alias("names"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.flatten(F.collect_list("tickers")).alias("tickers"),
    )
    listed = directory.groupBy("cik").agg(F.collect_set(F.upper("ticker")).alias("listed"))
    newest = F.array_max(F.transform("names", lambda n: n["latest"]))
    current = F.array_min(F.transform(F.filter("names", lambda n: n["latest"].eqNullSafe(F.col("newest"))), lambda n: n["name"]))
    named = companies.join(listed, "cik", "left").withColumn("newest", newest).withColumn("current", current)
    others = F.filter(F.transform("names", lambda n: n["name"]), lambda n: n != F.col("current"))
    tickers = F.concat("tickers", F.coalesce("listed", F.array().cast("array<string>")))
    return named.select(
        "cik", F.coalesce("current", F.lit(UNKNOWN_NAME)).alias("entity_name"), F.array_sort(others).alias("former_names"),
        F.array_sort(F.array_distinct(tickers)).alias("tickers"), "first_year", "last_year",
    )
