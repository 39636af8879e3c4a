"""Customer and person views: lifetime metrics, repeat buying, cohorts, segments and the
customer dimension.

Accounts (``customer_id``) belong to persons (``customer_unique_id``); several accounts can
share a person and, in dirty exports, one account id can carry several persons, resolved to
the greatest. Orders reach persons through a one-row-per-account lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_sum
from retail_refinery.functions.text import normalise_region, nullify_missing, plain_name
from retail_refinery.functions.time import month_text
from retail_refinery.operators.aggregates import customer_lifetime
from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.plans.cleaning import clean_customers, clean_orders, typed_orders
from retail_refinery.plans.duckdb_expr import amt, ts, txt
from retail_refinery.plans.tables import person_lookup
from retail_refinery.schemas import CUSTOMER_COLUMNS
from retail_refinery.sources.raw import RawTables, read_raw_tables


def _clean_customers(raw: RawTables) -> DataFrame:
    return clean_customers(
        raw.customers, clean_orders(raw.orders, raw.order_items, raw.customers), purchases=typed_orders(raw.orders)
    )


def customer_lifetime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: first and last purchase, distinct orders and total revenue."""
    raw = read_raw_tables(spark, tables_dir)
    return customer_lifetime(clean_orders(raw.orders, raw.order_items, raw.customers))


_PERSON_ORDERS_CTE = f"""
t AS (
  SELECT {txt('order_id')} AS order_id,
         COALESCE(SUM(TRY_CAST({amt(txt('price'))} AS DECIMAL(28,6))), 0) AS total
  FROM shop_order_items WHERE {txt('order_id')} IS NOT NULL GROUP BY 1
),
p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid
      FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1),
po AS (
  SELECT o.order_id, p.uid, {ts(txt('order_purchase_timestamp'))} AS purchase, COALESCE(t.total, 0) AS total
  FROM shop_orders o LEFT JOIN t ON o.order_id = t.order_id LEFT JOIN p ON {txt('o.customer_id')} = p.customer_id
),
m AS (
  SELECT uid, MIN(purchase) AS first_order_date, MAX(purchase) AS last_order_date,
         COUNT(DISTINCT order_id) AS num_orders, CAST(SUM(total) AS DOUBLE) AS total_revenue
  FROM po WHERE uid IS NOT NULL GROUP BY 1
)"""

CUSTOMER_LIFETIME_SQL = f"""
WITH {_PERSON_ORDERS_CTE}
SELECT uid AS customer_unique_id, first_order_date, last_order_date, num_orders, total_revenue FROM m
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH {_PERSON_ORDERS_CTE},
cut AS (SELECT MAX(purchase) - INTERVAL 365 DAY AS cutoff FROM po)
SELECT {txt('c.customer_id')} AS customer_id, {txt('c.customer_unique_id')} AS customer_unique_id,
       {txt('c.customer_zip_code_prefix')} AS customer_zip_code_prefix, {txt('c.customer_city')} AS customer_city,
       {txt('c.customer_state')} AS customer_state,
       m.first_order_date, m.last_order_date, COALESCE(m.num_orders, 0) AS num_orders,
       COALESCE(m.total_revenue, 0.0) AS total_revenue,
       COALESCE(m.last_order_date >= (SELECT cutoff FROM cut), false) AS active
FROM shop_customers c LEFT JOIN m ON {txt('c.customer_unique_id')} = m.uid
"""


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per number of distinct orders ``num_orders``: ``persons`` with exactly that many,
    ``orders`` = n x persons and ``share_of_persons`` among all buying persons."""
    o = typed_orders(orders).select("order_id", "customer_id").join(person_lookup(customers), "customer_id", "inner")
    per_person = o.groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("num_orders"))
    total = per_person.agg(F.count(F.lit(1))).scalar()
    return per_person.groupBy("num_orders").agg(F.count(F.lit(1)).alias("persons")).select(
        "num_orders",
        "persons",
        (F.col("num_orders") * F.col("persons")).alias("orders"),
        F.try_divide(F.col("persons"), total).cast("double").alias("share_of_persons"),
    )


def repeat_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return repeat_customers(raw.orders, raw.customers)


REPEAT_CUSTOMERS_SQL = f"""
WITH {_PERSON_ORDERS_CTE},
g AS (SELECT num_orders, COUNT(*) AS persons FROM m GROUP BY 1)
SELECT num_orders, persons, num_orders * persons AS orders, persons / (SELECT SUM(persons) FROM g) AS share_of_persons
FROM g
"""


def _band(n: F.Column) -> F.Column:
    return F.when(n <= 0, "0").when(n == 1, "1").when(n == 2, "2").otherwise("3+")


def customer_activity_segments(cleaned_customers: DataFrame) -> DataFrame:
    """Per (``active``, order-count ``band`` '0', '1', '2', '3+'): customer rows and their
    summed lifetime ``revenue`` (a person counts once per account)."""
    return cleaned_customers.groupBy("active", _band(F.col("num_orders")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), exact_sum("total_revenue").alias("revenue")
    )


def customer_activity_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_activity_segments(_clean_customers(read_raw_tables(spark, tables_dir)))


CUSTOMER_ACTIVITY_SEGMENTS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL})
SELECT active, CASE WHEN num_orders <= 0 THEN '0' WHEN num_orders = 1 THEN '1' WHEN num_orders = 2 THEN '2' ELSE '3+' END AS band,
       COUNT(*) AS customers, CAST(SUM(CAST(total_revenue AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM c GROUP BY 1, 2
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: ``accounts`` (rows), ``distinct_accounts``, accounts no order refers to
    (``without_orders``) and persons none of whose accounts any order refers to
    (``persons_without_orders``)."""
    c = customers.select(
        nullify_missing(F.col("customer_id")).alias("customer_id"),
        nullify_missing(F.col("customer_unique_id")).alias("customer_unique_id"),
    )
    ordered = (
        orders.select(nullify_missing(F.col("customer_id")).alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    flagged = c.join(ordered, "customer_id", "left").withColumn("has_order", F.coalesce("has_order", F.lit(False)))
    persons = (
        flagged.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.max("has_order").alias("any_order"))
        .agg(F.count_if(~F.col("any_order")))
        .scalar()
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("customer_id").alias("distinct_accounts"),
        F.count_distinct(F.when(~F.col("has_order"), F.col("customer_id"))).alias("without_orders"),
    ).withColumn("persons_without_orders", persons.cast("long"))


def customers_without_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return customers_without_orders(raw.customers, raw.orders)


CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH c AS (SELECT {txt('customer_id')} AS cid, {txt('customer_unique_id')} AS uid FROM shop_customers),
oc AS (SELECT DISTINCT {txt('customer_id')} AS cid FROM shop_orders WHERE {txt('customer_id')} IS NOT NULL),
f AS (SELECT c.cid, c.uid, oc.cid IS NOT NULL AS has_order FROM c LEFT JOIN oc ON c.cid = oc.cid)
SELECT COUNT(*) AS accounts, COUNT(DISTINCT cid) AS distinct_accounts,
       COUNT(DISTINCT cid) FILTER (WHERE NOT has_order) AS without_orders,
       (SELECT COUNT(*) FROM (SELECT uid FROM f WHERE uid IS NOT NULL GROUP BY uid HAVING NOT bool_or(has_order))) AS persons_without_orders
FROM f
"""


def customer_identity_conflicts(customers: DataFrame) -> DataFrame:
    """Account ids whose rows name at least two distinct persons: ``rows``, ``unique_ids`` and
    the ``chosen_unique_id`` (greatest) that order cleaning attaches."""
    c = customers.select(
        nullify_missing(F.col("customer_id")).alias("customer_id"),
        nullify_missing(F.col("customer_unique_id")).alias("customer_unique_id"),
    )
    return (
        c.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_unique_id").alias("unique_ids"),
            F.max("customer_unique_id").alias("chosen_unique_id"),
        )
        .where(F.col("unique_ids") >= 2)
    )


def customer_identity_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_identity_conflicts(read_raw_tables(spark, tables_dir).customers)


CUSTOMER_IDENTITY_CONFLICTS_SQL = f"""
SELECT {txt('customer_id')} AS customer_id, COUNT(*) AS rows, COUNT(DISTINCT {txt('customer_unique_id')}) AS unique_ids,
       MAX({txt('customer_unique_id')}) AS chosen_unique_id
FROM shop_customers GROUP BY 1 HAVING COUNT(DISTINCT {txt('customer_unique_id')}) >= 2
"""


def approx_distinct_buyers_by_state(customers: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region (trimmed, upper-cased; null its own row): approximate distinct persons among
    accounts that placed an order. A HyperLogLog++ sketch per region (relative error ``rsd``)
    keeps memory fixed however many persons a region has."""
    buyers = orders.select(nullify_missing(F.col("customer_id")).alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    c = customers.select(
        nullify_missing(F.col("customer_id")).alias("customer_id"),
        nullify_missing(F.col("customer_unique_id")).alias("customer_unique_id"),
        normalise_region(F.col("customer_state")).alias("customer_state"),
    ).join(buyers, "customer_id", "left_semi")
    return c.groupBy("customer_state").agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def approx_distinct_buyers_by_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return approx_distinct_buyers_by_state(raw.customers, raw.orders)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (first-purchase month ``cohort``, ``months_since``): distinct ``persons`` of the
    cohort ordering in that month, the ``cohort_size`` and ``retention``.

    Orders are first reduced to distinct (person, month) pairs, at most one per month per
    person, so even a person with a huge share of orders adds only a few rows to the joins."""
    o = (
        typed_orders(orders)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("m"))
        .join(person_lookup(customers), "customer_id", "inner")
        .select("customer_unique_id", "m")
        .distinct()
    )
    first = o.groupBy("customer_unique_id").agg(F.min("m").alias("c"))
    pairs = o.join(first, "customer_unique_id", "inner")
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = pairs.groupBy("c", F.months_between("m", "c").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("persons")
    )
    return counts.join(sizes, "c", "inner").select(
        month_text(F.col("c")).alias("cohort"),
        "months_since",
        "persons",
        "cohort_size",
        (F.col("persons") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def cohort_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return cohort_retention(raw.orders, raw.customers)


COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid
           FROM shop_customers WHERE {txt('customer_id')} IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT p.uid, date_trunc('month', {ts(txt('order_purchase_timestamp'))}) AS m
      FROM shop_orders JOIN p ON {txt('shop_orders.customer_id')} = p.customer_id
      WHERE p.uid IS NOT NULL AND {ts(txt('order_purchase_timestamp'))} IS NOT NULL),
f AS (SELECT uid, MIN(m) AS c FROM o GROUP BY 1),
s AS (SELECT c, COUNT(*) AS cohort_size FROM f GROUP BY 1),
k AS (SELECT f.c, CAST(date_diff('month', f.c, o.m) AS INTEGER) AS months_since, COUNT(*) AS persons
      FROM o JOIN f ON o.uid = f.uid GROUP BY 1, 2)
SELECT strftime(k.c, '%Y-%m') AS cohort, months_since, persons, cohort_size, persons / cohort_size AS retention
FROM k JOIN s ON k.c = s.c
"""


RFM_SEGMENTS = [
    ("champions", "recent, frequent and high-spending"),
    ("loyal", "frequent buyers"),
    ("big_spenders", "high spending"),
    ("new", "recent first-time buyers"),
    ("at_risk", "used to buy often or much, not recently"),
    ("hibernating", "long inactive, low frequency and spend"),
    ("other", "everyone else"),
]


def rfm_segments(cleaned_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per person and a named segment.

    Recency is whole days from the person's last purchase to the latest purchase over all
    orders; frequency is distinct orders; monetary is lifetime revenue. Scores are quintiles
    of each measure over all persons, taken from approximate quantile sketches in one global
    aggregate and attached as scalar subqueries, so no global sort or window is needed.
    Persons without a parsed purchase get recency score 1."""
    metrics = customer_lifetime(cleaned_orders)
    latest = cleaned_orders.select("order_purchase_timestamp").agg(F.max("order_purchase_timestamp")).scalar()
    m = metrics.withColumn(
        "recency_days", F.floor((latest - F.col("last_order_date")).cast("decimal(24,6)") / 86400).cast("long")
    )
    cuts = [0.2, 0.4, 0.6, 0.8]
    q = m.agg(
        F.percentile_approx("recency_days", cuts, accuracy).alias("r"),
        F.percentile_approx("num_orders", cuts, accuracy).alias("f"),
        F.percentile_approx("total_revenue", cuts, accuracy).alias("m"),
    )
    r_cut, f_cut, m_cut = (q.select(c).scalar() for c in ("r", "f", "m"))

    def score(col: F.Column, cut: F.Column, higher_is_better: bool) -> F.Column:
        above = sum((F.when(col > cut[i], 1).otherwise(0) for i in range(4)), F.lit(0))
        s = F.lit(1) + above
        return F.when(col.isNotNull(), s if higher_is_better else F.lit(6) - s).cast("int")

    scored = m.select(
        "customer_unique_id",
        "recency_days",
        F.col("num_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
        F.coalesce(score(F.col("recency_days"), r_cut, False), F.lit(1)).alias("r_score"),
        score(F.col("num_orders"), f_cut, True).alias("f_score"),
        score(F.col("total_revenue"), m_cut, True).alias("m_score"),
    )
    r, f, mm = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (mm >= 4), "champions")
        .when((f >= 4) & (r >= 3), "loyal")
        .when((mm >= 4) & (r >= 3), "big_spenders")
        .when((r >= 4) & (f <= 1), "new")
        .when((r <= 2) & ((f >= 3) | (mm >= 3)), "at_risk")
        .when((r <= 2) & (f <= 2) & (mm <= 2), "hibernating")
        .otherwise("other")
    )
    return scored.withColumn("rfm_cell", F.format_string("%d%d%d", r, f, mm)).withColumn("segment", segment)


def rfm_segments_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return rfm_segments(clean_orders(raw.orders, raw.order_items, raw.customers))


def dim_customers(cleaned_customers: DataFrame) -> DataFrame:
    """The customer dimension of the star schema: one row per account id.

    The account id is the dimension key: it is unique per row and stable across rebuilds (a
    64-bit hash would risk collisions at billions of accounts). Attributes of repeated or
    conflicting account rows resolve to the greatest non-null value (the person id chosen the
    same way as in order cleaning); region codes are trimmed and upper-cased and city names
    trimmed and lower-cased for grouping. Lifetime metrics are the person's."""
    attrs = cleaned_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("customer_unique_id").alias("customer_unique_id"),
        F.max("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.max(F.lower(F.trim("customer_city"))).alias("customer_city"),
        F.max(normalise_region(F.col("customer_state"))).alias("customer_state"),
        F.count(F.lit(1)).alias("source_rows"),
    )
    metrics = cleaned_customers.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.max("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.max("num_orders").alias("num_orders"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("active").alias("active"),
    )
    return (
        left_join_on_key(attrs, metrics, "customer_unique_id")
        .select(
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
            "first_order_date",
            "last_order_date",
            F.coalesce("num_orders", F.lit(0).cast("long")).alias("num_orders"),
            F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
            F.coalesce("active", F.lit(False)).alias("active"),
            "source_rows",
        )
    )


def customers_by_city(customers: DataFrame) -> DataFrame:
    """Per region and city: distinct ``accounts`` and ``persons``, how many ``spellings`` the city
    has, and the ``usual_spelling`` (on most rows; the smallest on a tie). Spellings that differ in
    case, accents or spaces only are one city; customers without a city are a row of their own.
    Each distinct text is brought into its plain form once."""
    text = [nullify_missing(c).alias(c) for c in ("customer_id", "customer_unique_id", "customer_city")]
    written = customers.select(normalise_region("customer_state").alias("customer_state"), *text)
    cities = written.select("customer_city").where("customer_city is not null").distinct()
    named = left_join_on_key(written, cities.withColumn("city", plain_name("customer_city")), "customer_city")
    place = F.struct("customer_state", "city").alias("place")  # structs with null fields equal each other
    spellings = named.groupBy(place, "customer_city").agg(F.count("*").alias("rows")).groupBy("place").agg(
        F.count("customer_city").alias("spellings"),
        F.min_by("customer_city", F.struct(-F.col("rows"), "customer_city")).alias("usual_spelling"),
    )
    people = named.groupBy(place).agg(
        F.count_distinct("customer_id").alias("accounts"), F.count_distinct("customer_unique_id").alias("persons")
    )
    return people.join(spellings, "place").select("place.*", "accounts", "persons", "spellings", "usual_spelling")


def customers_by_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_by_city(read_raw_tables(spark, tables_dir).customers)


def dim_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim_customers(_clean_customers(read_raw_tables(spark, tables_dir)))


__all__ = [
    "CUSTOMER_COLUMNS",
    "approx_distinct_buyers_by_state",
    "cohort_retention",
    "customer_activity_segments",
    "customer_identity_conflicts",
    "customers_without_orders",
    "dim_customers",
    "repeat_customers",
    "rfm_segments",
]


def orders_fact(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """The order fact table of the star schema: one row per distinct order id with its
    customer dimension key (account id), the buyer's person, the buyer's region, normalised
    status, purchase time and month, item totals and delivery delay.

    Orders are de-duplicated before any join; the region and person lookups collapse the
    customer table to one row per account first, so no join multiplies orders."""
    from retail_refinery.functions.text import normalise_status
    from retail_refinery.functions.time import month_text
    from retail_refinery.operators.lookup import left_join_on_key
    from retail_refinery.plans.tables import region_of_account

    cleaned = clean_orders(orders, items, customers).dropDuplicates(["order_id"])
    with_region = left_join_on_key(cleaned, region_of_account(customers), "customer_id")
    return with_region.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        normalise_status("order_status").alias("order_status"),
        "order_purchase_timestamp",
        month_text("order_purchase_timestamp").alias("purchase_month"),
        "order_total",
        "total_freight",
        "num_items",
        "delayed_days",
        "order_completed",
    )


def orders_fact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir)
    return orders_fact(raw.orders, raw.order_items, raw.customers)
