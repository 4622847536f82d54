"""Reports over the sales fact, the product dimension and the expense ledger.

Every report aggregates before it joins: monthly sales and monthly expenses
are each reduced to one row per store and month, then joined, so the join
sees two small inputs and cannot fan out.  Catalog attributes are joined by
bounded broadcast (see ``operators.joins``).  Money stays decimal; sums
widen (``decimal(12,2)`` sums to ``decimal(22,2)``) and stored report
columns are rounded half away from zero and cast with an overflow check.

Unless a report says otherwise, only fact rows with a known product count,
so unknown SKUs drop out of all product-based reports (``control_totals``
reconciles the difference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tillflow import schemas
from tillflow.functions.columns import checked_cast, money_product, month_start, normalize_label, week_start
from tillflow.operators.joins import attach_product
from tillflow.runs import Run


def matched_sales(fact: DataFrame) -> DataFrame:
    """Fact rows with a resolved product."""
    return fact.where(F.col("product_id").isNotNull())


def stamp(df: DataFrame, run: Run, column: str = "generated_at") -> DataFrame:
    """Add the run's audit time, one value for every row."""
    return df.withColumn(column, F.lit(run.run_ts).cast("timestamp"))


def _money(c, t: DecimalType = schemas.MONTH_MONEY, what: str = "amount"):
    return checked_cast(F.round(c, 2), t, what)


# -- daily -----------------------------------------------------------------

def daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Units and revenue per sale date and product across all stores."""
    return (
        matched_sales(fact)
        .groupBy("sale_date", "product_id")
        .agg(F.sum("quantity").alias("q"), F.sum("revenue").alias("r"))
        .select(
            "sale_date",
            "product_id",
            checked_cast(F.col("q"), IntegerType(), "total_qty").alias("total_qty"),
            checked_cast(F.col("r"), schemas.LINE_MONEY, "total_revenue").alias("total_revenue"),
        )
    )


def daily_product_store_demand(fact: DataFrame) -> DataFrame:
    """Daily units and fact-row count per product and store."""
    return (
        matched_sales(fact)
        .groupBy("sale_date", "product_id", "store_id")
        .agg(F.sum("quantity").alias("total_qty"), F.count(F.lit(1)).alias("n_transactions"))
    )


def daily_store_sales(fact: DataFrame) -> DataFrame:
    """Transactions, units and revenue per store and day, with the part of
    revenue that has a known product."""
    matched = F.when(F.col("product_id").isNotNull(), F.col("revenue"))
    return fact.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("quantity").alias("total_qty"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(matched), F.lit(0).cast(schemas.SUM_MONEY)).alias("matched_revenue"),
    )


def weekly_store_sales(fact: DataFrame) -> DataFrame:
    """Transactions, units and revenue per store and Monday-started week."""
    return (
        fact.withColumn("week_start", week_start("sale_date"))
        .groupBy("store_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum("quantity").alias("total_qty"),
            F.sum("revenue").alias("revenue"),
        )
    )


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    """Transactions, revenue and trading days per store and hour of day."""
    return (
        fact.withColumn("sale_hour", F.hour("sale_ts"))
        .groupBy("store_id", "sale_hour")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("sale_date").alias("n_days"),
        )
    )


def month_to_date_store_revenue(fact: DataFrame) -> DataFrame:
    """Each store's daily revenue and its running month-to-date total.

    The window runs over one store-month of daily totals (at most 31
    rows), so no window partition can grow with the data."""
    daily = fact.groupBy("store_id", "sale_date").agg(F.sum("revenue").alias("revenue"))
    w = (
        Window.partitionBy("store_id", month_start("sale_date"))
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("mtd_revenue", F.sum("revenue").over(w).cast("decimal(22,2)"))


# -- monthly -----------------------------------------------------------------

def monthly_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Matched revenue and cost of goods (quantity x current unit cost) per
    store and month, exact."""
    lines = attach_product(matched_sales(fact), dim_product, "unit_cost")
    return (
        lines.withColumn("month_start", month_start("sale_date"))
        .groupBy("month_start", "store_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(money_product("quantity", "unit_cost")).alias("cogs"),
        )
    )


def monthly_store_sales_cogs(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``monthly_sales`` with revenue and cost as ``decimal(22,2)``."""
    return monthly_sales(fact, dim_product).select(
        "month_start",
        "store_id",
        checked_cast(F.col("revenue"), schemas.SUM_MONEY, "revenue").alias("revenue"),
        checked_cast(F.col("cogs"), schemas.SUM_MONEY, "cogs").alias("cogs"),
    )


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Total expenses and ledger lines per store and month, every type and
    double entry included."""
    return (
        expenses.withColumn("month_start", month_start("expense_date"))
        .groupBy("month_start", "store_id")
        .agg(F.sum("amount").alias("expenses"), F.count(F.lit(1)).alias("n_lines"))
    )


def compute_profit(joined: DataFrame) -> DataFrame:
    """Missing expenses count as 0; ``profit = revenue - cogs - expenses``;
    all amounts rounded to cents as ``decimal(14,2)``."""
    expenses = F.coalesce(F.col("expenses"), F.lit(0))
    return joined.select(
        "month_start",
        "store_id",
        _money(F.col("revenue"), what="revenue").alias("revenue"),
        _money(F.col("cogs"), what="cogs").alias("cogs"),
        _money(expenses, what="expenses").alias("expenses"),
        _money(F.col("revenue") - F.col("cogs") - expenses, what="profit").alias("profit"),
    )


def monthly_profitability(fact: DataFrame, dim_product: DataFrame, expenses: DataFrame, run: Run) -> DataFrame:
    """Revenue, cost of goods, expenses and profit per store and month with
    matched sales; a store-month with only expenses has no row."""
    sales = monthly_sales(fact, dim_product)
    costs = monthly_expenses(expenses).select("month_start", "store_id", "expenses")
    return stamp(compute_profit(sales.join(costs, ["month_start", "store_id"], "left")), run)


def expense_only_store_months(fact: DataFrame, expenses: DataFrame) -> DataFrame:
    """Store-months with expenses but no matched sale, which the
    profitability report leaves out."""
    sold = matched_sales(fact).select(month_start("sale_date").alias("month_start"), "store_id").distinct()
    costs = monthly_expenses(expenses).select(
        "month_start", "store_id", checked_cast(F.col("expenses"), schemas.SUM_MONEY, "expenses").alias("expenses")
    )
    return costs.join(sold, ["month_start", "store_id"], "left_anti")


def sales_only_store_months(fact: DataFrame, expenses: DataFrame) -> DataFrame:
    """Store-months with matched sales but no booked expense, whose profit
    the report therefore overstates."""
    sales = (
        matched_sales(fact)
        .withColumn("month_start", month_start("sale_date"))
        .groupBy("month_start", "store_id")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_transactions"))
    )
    booked = expenses.select(month_start("expense_date").alias("month_start"), "store_id").distinct()
    return sales.join(booked, ["month_start", "store_id"], "left_anti")


def store_month_expense_breakdown(expenses: DataFrame) -> DataFrame:
    """Expenses per store, month and expense type, the type compared
    without case or outer spaces."""
    return (
        expenses.withColumn("month_start", month_start("expense_date"))
        .withColumn("expense_type", normalize_label("expense_type"))
        .groupBy("month_start", "store_id", "expense_type")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    )


def expense_double_entries(expenses: DataFrame) -> DataFrame:
    """Ledger lines that look entered twice: equal store, date, type (case-
    and padding-insensitive) and amount under two or more ids."""
    return (
        expenses.withColumn("expense_type", normalize_label("expense_type"))
        .groupBy("store_id", "expense_date", "expense_type", "amount")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("expense_id")).alias("expense_ids"))
        .where(F.col("n_lines") > 1)
        .withColumn(
            "excess_amount",
            (F.col("amount") * (F.col("n_lines") - 1).cast(DecimalType(20, 0))).cast(schemas.SUM_MONEY),
        )
    )


def store_profit_rank_monthly(monthly: DataFrame) -> DataFrame:
    """Stores ranked by profit within each month; ties share a rank."""
    month = Window.partitionBy("month_start")
    return monthly.select(
        "month_start",
        "store_id",
        "profit",
        F.rank().over(month.orderBy(F.desc("profit"))).alias("profit_rank"),
        F.count(F.lit(1)).over(month).alias("n_stores"),
    )


def monthly_category_margin(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per month and category (the
    category compared without case or outer spaces)."""
    lines = attach_product(matched_sales(fact), dim_product, "unit_cost", "category")
    agg = (
        lines.select(
            month_start("sale_date").alias("month_start"),
            normalize_label("category").alias("category"),
            "revenue",
            money_product("quantity", "unit_cost").alias("cost"),
        )
        .groupBy("month_start", "category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cogs"))
    )
    margin = F.col("revenue") - F.col("cogs")
    return agg.select(
        "month_start",
        "category",
        checked_cast(F.col("revenue"), schemas.SUM_MONEY, "revenue").alias("revenue"),
        checked_cast(F.col("cogs"), schemas.SUM_MONEY, "cogs").alias("cogs"),
        checked_cast(margin, schemas.SUM_MONEY, "gross_margin").alias("gross_margin"),
        F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double")).alias("margin_ratio"),
    )


def supplier_monthly_cogs(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, cost of goods and distinct products per supplier and month."""
    lines = attach_product(matched_sales(fact), dim_product, "unit_cost", "supplier")
    return (
        lines.withColumn("month_start", month_start("sale_date"))
        .groupBy("month_start", "supplier")
        .agg(
            F.sum("quantity").alias("units"),
            checked_cast(F.sum(money_product("quantity", "unit_cost")), schemas.SUM_MONEY, "cogs").alias("cogs"),
            F.count_distinct("product_id").alias("n_products"),
        )
    )


def returns_by_store_month(fact: DataFrame) -> DataFrame:
    """Return lines (negative quantity), returned units and refunded value
    per store and month."""
    return (
        fact.where(F.col("quantity") < 0)
        .withColumn("month_start", month_start("sale_date"))
        .groupBy("store_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("n_return_lines"),
            F.sum(-F.col("quantity").cast("bigint")).alias("return_units"),
            (-F.sum("revenue")).alias("return_value"),
        )
    )


def below_cost_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Matched sale lines priced below the product's current cost, with the
    exact shortfall."""
    lines = attach_product(matched_sales(fact).where(F.col("quantity") > 0), dim_product, "unit_cost")
    return lines.where(F.col("unit_price") < F.col("unit_cost")).select(
        "transaction_id",
        "store_id",
        "product_id",
        "sale_date",
        "quantity",
        "unit_price",
        "unit_cost",
        checked_cast(
            (F.col("unit_cost") - F.col("unit_price")) * F.col("quantity").cast(DecimalType(10, 0)),
            schemas.SUM_MONEY,
            "shortfall",
        ).alias("shortfall"),
    )


def unit_price_spread_by_product_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lowest, highest and mean selling price per product and month against
    the current cost (lines with positive quantity)."""
    lines = attach_product(matched_sales(fact).where(F.col("quantity") > 0), dim_product, "unit_cost")
    return (
        lines.withColumn("month_start", month_start("sale_date"))
        .groupBy("product_id", "month_start", "unit_cost")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
            F.count_if(F.col("unit_price") < F.col("unit_cost")).alias("n_below_cost"),
        )
        .select("product_id", "month_start", "n_lines", "min_price", "max_price", "avg_price", "unit_cost", "n_below_cost")
    )


def top_products_per_store_month(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue per store and month (ties by
    product id), with their rank, revenue and units.  The ranking window
    runs over one store-month's product totals, bounded by the catalog."""
    totals = (
        matched_sales(fact)
        .withColumn("month_start", month_start("sale_date"))
        .groupBy("store_id", "month_start", "product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    w = Window.partitionBy("store_id", "month_start").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = totals.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= n)
    return ranked.select("store_id", "month_start", "product_rank", "product_id", "revenue", "units")


def product_revenue_yoy(fact: DataFrame) -> DataFrame:
    """Monthly revenue per product against the same month a year before."""
    monthly = (
        matched_sales(fact)
        .withColumn("month_start", month_start("sale_date"))
        .groupBy("product_id", "month_start")
        .agg(F.sum("revenue").alias("revenue"))
    )
    prior = monthly.select(
        "product_id",
        F.add_months("month_start", 12).alias("month_start"),
        F.col("revenue").alias("prior_year_revenue"),
    )
    return monthly.join(prior, ["product_id", "month_start"], "left").select(
        "product_id",
        "month_start",
        "revenue",
        "prior_year_revenue",
        (F.col("revenue") - F.col("prior_year_revenue")).cast(DecimalType(23, 2)).alias("yoy_change"),
    )


def shrink_ratio_by_store_month(fact: DataFrame, expenses: DataFrame) -> DataFrame:
    """Booked shrink (stock loss) per store and month against matched
    revenue; store-months with shrink but no matched sales keep a null
    ratio.  Both sides are reduced to store-months before the join."""
    shrink = (
        expenses.where(normalize_label("expense_type") == F.lit("shrink"))
        .groupBy(month_start("expense_date").alias("month_start"), "store_id")
        .agg(F.sum("amount").cast(schemas.SUM_MONEY).alias("shrink"))
    )
    sold = (
        matched_sales(fact)
        .groupBy(month_start("sale_date").alias("month_start"), "store_id")
        .agg(F.sum("revenue").cast(schemas.SUM_MONEY).alias("revenue"))
    )
    ratio = F.when(F.col("revenue") > 0, F.col("shrink").cast("double") / F.col("revenue").cast("double"))
    return shrink.join(sold, ["month_start", "store_id"], "left").select(
        "month_start", "store_id", "shrink", "revenue", ratio.alias("shrink_ratio")
    )
