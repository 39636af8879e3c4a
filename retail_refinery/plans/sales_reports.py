"""Sales analyses that bring several tables together: cohorts, subtotals, baskets and where
revenue is lost between item lines and persons.

Item lines are added up per key before every join, so that popular products and sellers are few
rows by the time they meet another table.
"""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_sum, merged_parts, merged_sum, partial_sum
from retail_refinery.functions.parse import parse_amount
from retail_refinery.functions.text import is_present, nullify_missing
from retail_refinery.functions.time import month_text
from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.operators.ranking import ranked_from_top
from retail_refinery.plans.cleaning import person_of_account, typed_order_items
from retail_refinery.plans.duckdb_expr import amt, ts, txt, xsum
from retail_refinery.plans.item_reports import SELLER_MONTHLY_SALES_SQL, seller_monthly_sales
from retail_refinery.plans.tables import category_of_product, distinct_orders, region_of_account
from retail_refinery.schemas import ITEM_COLUMNS
from retail_refinery.sources.raw import RawTables, read_raw_table, read_raw_tables


def seller_cohort_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and month with a sale: ``cohort`` (month of the seller's first sale),
    ``months_since`` then, ``revenue``, ``cohort_size`` and how many of the cohort still sold
    (``active_sellers``, and ``retention`` as a share)."""

    def first_day(month: str) -> Column:
        return F.concat(month, F.lit("-01")).cast("date")

    sales = (
        seller_monthly_sales(items, orders)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("seller_id")))
        .withColumn("months_since", F.months_between(first_day("month"), first_day("cohort")).cast("int"))
    )
    active = sales.groupBy("cohort", "months_since").agg(F.count("*").alias("active_sellers"))
    size = active.where("months_since = 0").select("cohort", F.col("active_sellers").alias("cohort_size"))
    return sales.join(active.join(size, "cohort"), ["cohort", "months_since"]).select(
        "seller_id",
        "cohort",
        "months_since",
        "revenue",
        "cohort_size",
        "active_sellers",
        (F.col("active_sellers") / F.col("cohort_size")).alias("retention"),
    )


def seller_cohort_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seller_cohort_revenue(read_raw_table(spark, tables_dir, "order_items"), read_raw_table(spark, tables_dir, "orders"))


SELLER_COHORT_REVENUE_SQL = f"""
WITH m AS ({SELLER_MONTHLY_SALES_SQL}),
c AS (SELECT *, MIN(month) OVER (PARTITION BY seller_id) AS cohort FROM m),
s AS (SELECT seller_id, cohort, revenue,
             CAST(date_diff('month', CAST(cohort || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since
      FROM c)
SELECT seller_id, cohort, months_since, revenue,
       (SELECT COUNT(DISTINCT seller_id) FROM s x WHERE x.cohort = s.cohort) AS cohort_size,
       COUNT(*) OVER (PARTITION BY cohort, months_since) AS active_sellers,
       COUNT(*) OVER (PARTITION BY cohort, months_since)
         / (SELECT COUNT(DISTINCT seller_id) FROM s x WHERE x.cohort = s.cohort) AS retention
FROM s
"""


CUBE_COLUMNS = ["customer_state", "product_category_name", "month"]


def _subtotals(sales: DataFrame, free: list[str], kept: list[str]) -> DataFrame:
    """Sums by ``kept`` and every subset of ``free``; what is left out reads 'all'. ``sales`` has
    one row per order and values of ``kept``, so that its rows count orders."""
    subsets = chain.from_iterable(combinations(free, n) for n in range(len(free) + 1))
    sums = sales.groupingSets([[*kept, *s] for s in subsets], *kept, *free).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in free],
        F.sum("lines").alias("lines"),
        F.count("order_id").alias("orders"),
        merged_sum("price").alias("revenue"),
    )
    names = [
        F.when(F.col(f"no_{c}") == 1, "all").otherwise(F.col(c)).alias(c) if c in free else (F.col(c) if c in kept else F.lit("all").alias(c))
        for c in CUBE_COLUMNS
    ]
    return sums.select(*names, "lines", "orders", "revenue")


def sales_cube(raw: RawTables) -> DataFrame:
    """Item ``lines``, distinct ``orders`` and ``revenue`` by customer region, product category
    and purchase month, with all subtotals ('all' in what is left out). What can't be found is
    'unknown'.

    An order has one region and month but can have several categories. Subtotals with a category
    are added up from rows per order and category, the others from rows per order; so orders are
    counted without collecting distinct ids for each of the eight groupings."""

    def known(c: str) -> Column:
        return F.coalesce(c, F.lit("unknown")).alias(c)

    lines = typed_order_items(raw.order_items).groupBy("order_id", "product_id").agg(
        F.count("*").alias("lines"), partial_sum("price").alias("price")
    )
    categories = left_join_on_key(lines, category_of_product(raw.products), "product_id").select(
        "order_id", known("product_category_name"), "lines", "price"
    )
    orders = distinct_orders(raw.orders, "order_id", "customer_id", month_text("order_purchase_timestamp").alias("month"))
    orders = left_join_on_key(orders, region_of_account(raw.customers), "customer_id").select("order_id", "customer_state", "month")

    def added_up(sales: DataFrame, *keys: str) -> DataFrame:
        return sales.groupBy(*keys).agg(F.sum("lines").alias("lines"), merged_parts("price").alias("price"))

    per_category = left_join_on_key(added_up(categories, "order_id", "product_category_name"), orders, "order_id").select(
        "order_id", "product_category_name", known("customer_state"), known("month"), "lines", "price"
    )
    per_order = added_up(per_category, "order_id", "customer_state", "month")
    free = ["customer_state", "month"]
    return _subtotals(per_category, free, ["product_category_name"]).unionByName(_subtotals(per_order, free, []))


def sales_cube_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(read_raw_tables(spark, tables_dir))


SALES_CUBE_SQL = f"""
WITH c AS (SELECT {txt('customer_id')} AS id, MAX(upper(trim({txt('customer_state')}))) AS state FROM shop_customers GROUP BY 1),
p AS (SELECT {txt('product_id')} AS id, MAX({txt('product_category_name')}) AS category FROM shop_products GROUP BY 1),
o AS (SELECT DISTINCT order_id, {txt('customer_id')} AS customer_id,
             strftime({ts(txt('order_purchase_timestamp'))}, '%Y-%m') AS month FROM shop_orders),
l AS (SELECT {txt('i.order_id')} AS order_id, {amt(txt('price'))} AS price, COALESCE(c.state, 'unknown') AS s,
             COALESCE(p.category, 'unknown') AS k, COALESCE(o.month, 'unknown') AS m
      FROM shop_order_items i LEFT JOIN o ON {txt('i.order_id')} = o.order_id
      LEFT JOIN c ON o.customer_id = c.id LEFT JOIN p ON {txt('i.product_id')} = p.id)
SELECT CASE WHEN GROUPING(s) = 1 THEN 'all' ELSE s END AS customer_state,
       CASE WHEN GROUPING(k) = 1 THEN 'all' ELSE k END AS product_category_name,
       CASE WHEN GROUPING(m) = 1 THEN 'all' ELSE m END AS month,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, {xsum('price')} AS revenue
FROM l GROUP BY CUBE (s, k, m)
"""


def products_bought_together(items: DataFrame) -> DataFrame:
    """Per pair of products found in one order: ``baskets`` with both, with either
    (``baskets_a``, ``baskets_b``), and ``lift``, how many times more baskets hold both than if
    products were bought independently. A product counts once per order."""
    present = items.where(is_present("order_id") & is_present("product_id"))
    baskets = present.select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    everything = baskets.agg(F.count_distinct("order_id")).scalar()
    a, b = (baskets.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    size_a, size_b = (sizes.select(F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"baskets_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    lift = F.col("baskets").cast("double") * everything / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(size_a, "product_a").join(size_b, "product_b").select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def products_bought_together_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_raw_table(spark, tables_dir, "order_items"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items
           WHERE {txt('order_id')} IS NOT NULL AND {txt('product_id')} IS NOT NULL),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, sa.n AS baskets_a, sb.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON product_a = sa.product_id JOIN s sb ON product_b = sb.product_id
"""


REVENUE_OUTCOMES = ["unpriced", "no_order", "no_account", "no_person", "credited"]


def reconcile_revenue(raw: RawTables) -> DataFrame:
    """What becomes of all item lines on the way to a person's revenue, one row per outcome:
    ``lines``, ``revenue``, and the part of both in surplus copies of repeated lines.

    A line is 'unpriced', or its order ('no_order'), the order's account ('no_account') or the
    account's person ('no_person') is missing, in that order; all others are 'credited'."""
    accounts = person_of_account(raw.customers).groupBy("customer_id").agg(F.count("customer_unique_id").alias("persons"))
    orders = left_join_on_key(distinct_orders(raw.orders, "order_id", "customer_id"), accounts.where("customer_id is not null"), "customer_id")
    reached = F.when(F.col("persons").isNull(), "no_account").when(F.col("persons") == 0, "no_person").otherwise("credited")
    copies = raw.order_items.groupBy(*ITEM_COLUMNS).agg(F.count("*").alias("lines"))
    lines = copies.select(
        nullify_missing("order_id").alias("order_id"), parse_amount(nullify_missing("price")).alias("price"), "lines"
    )
    found = left_join_on_key(lines, orders.select("order_id", reached.alias("reached")), "order_id").groupBy(
        F.when(F.col("price").isNull(), "unpriced").otherwise(F.coalesce("reached", F.lit("no_order"))).alias("outcome")
    ).agg(
        F.sum("lines").alias("lines"),
        exact_sum(F.col("price") * F.col("lines")).alias("revenue"),
        F.sum(F.col("lines") - 1).alias("repeat_lines"),
        exact_sum(F.col("price") * (F.col("lines") - 1)).alias("repeat_revenue"),
    )
    outcomes = found.sparkSession.range(1).select(F.explode(F.array(*[F.lit(x) for x in REVENUE_OUTCOMES])).alias("outcome"))
    return outcomes.join(found, "outcome", "left").fillna(0)


def reconcile_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_revenue(read_raw_tables(spark, tables_dir))


_COPIES = ", ".join(ITEM_COLUMNS)

RECONCILE_REVENUE_SQL = f"""
WITH a AS (SELECT {txt('customer_id')} AS id, COUNT({txt('customer_unique_id')}) AS persons FROM shop_customers GROUP BY 1),
o AS (SELECT DISTINCT order_id, {txt('customer_id')} AS customer_id FROM shop_orders),
i AS (SELECT *, row_number() OVER (PARTITION BY {_COPIES}) > 1 AS surplus FROM shop_order_items),
l AS (SELECT {amt(txt('price'))} AS price, surplus,
             CASE WHEN {amt(txt('price'))} IS NULL THEN 'unpriced' WHEN o.order_id IS NULL THEN 'no_order'
                  WHEN a.id IS NULL THEN 'no_account' WHEN a.persons = 0 THEN 'no_person' ELSE 'credited' END AS outcome
      FROM i LEFT JOIN o ON {txt('i.order_id')} = o.order_id LEFT JOIN a ON o.customer_id = a.id)
SELECT x.outcome, COUNT(l.outcome) AS lines, {xsum('price')} AS revenue,
       COUNT(*) FILTER (WHERE surplus) AS repeat_lines, {xsum('CASE WHEN surplus THEN price END')} AS repeat_revenue
FROM (SELECT unnest({REVENUE_OUTCOMES}) AS outcome) x LEFT JOIN l ON l.outcome = x.outcome GROUP BY 1
"""


def product_revenue_ranking(items: DataFrame) -> DataFrame:
    """Per product: ``revenue``, its ``revenue_rank`` (equal products share one) and
    ``cumulative_share``, the share of all revenue that products of this rank or a better one
    bring in together."""
    price = parse_amount(nullify_missing(F.col("price"))).try_cast("decimal(28,6)")
    cents = (F.round(F.coalesce(F.sum(price), F.lit(0)), 2) * 100).cast("decimal(38,0)")
    products = items.select(nullify_missing(F.col("product_id")).alias("product_id"), "price").where("product_id is not null").groupBy("product_id").agg(cents.alias("cents"))
    ranked = ranked_from_top(products, "cents")
    everything = products.agg(F.sum("cents").cast("double")).scalar()
    return ranked.select(
        "product_id",
        (F.col("cents").cast("double") / 100).alias("revenue"),
        F.col("rank").alias("revenue_rank"),
        F.try_divide(F.col("running_total").cast("double"), everything).alias("cumulative_share"),
    )


def product_revenue_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_revenue_ranking(read_raw_table(spark, tables_dir, "order_items"))


PRODUCT_REVENUE_RANKING_SQL = f"""
WITH p AS (
  SELECT {txt('product_id')} AS product_id, ROUND(COALESCE(SUM(TRY_CAST({amt(txt('price'))} AS DECIMAL(28,6))), 0), 2) AS revenue
  FROM shop_order_items WHERE {txt('product_id')} IS NOT NULL GROUP BY 1
)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       CAST(SUM(revenue) OVER (ORDER BY revenue DESC) AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS cumulative_share
FROM p
"""
