"""What customers buy together, who stays, and who will return."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import money_sum
from tallyspark.operators.joins import join_small
from tallyspark.operators.ranking import rank_with_running_total
from tallyspark.plans.clean_table import clean_orders
from tallyspark.plans.sql import over_clean
from tallyspark.session import new_work_dir
from tallyspark.sources.sinks import write_parquet

#: Products of a basket that are paired in one piece of work.
BASKET_BLOCK = 500
#: Bought products whose offers are ranked in one piece of work; each has a dozen offers or more.
BASKET_ROWS = 250_000
#: Stands for the confidence of a product that the customer has; real ones are 1 at most.
BOUGHT = 2.0


def _pairs_in_baskets(bought: DataFrame) -> DataFrame:
    """How many customers bought both of each ordered pair of different products.

    A basket of very many products is cut into blocks, and each block is paired
    with the whole basket in a piece of work of its own.
    """
    blocks = F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("blocks")
    bought = bought.join(bought.groupBy("customer_id").agg(blocks), "customer_id")
    own = F.pmod(F.xxhash64("product_name"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = bought.select("customer_id", own.alias("block"), "product_name")
    right = bought.select("customer_id", every.alias("block"), F.col("product_name").alias("other_product"))
    return (left.join(right, ["customer_id", "block"]).where("product_name <> other_product")
            .groupBy("product_name", "other_product").agg(F.count("*").alias("both_buyers")))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, with confidence and lift."""
    bought = clean_orders(spark, source_dir).select("customer_id", "product_name").distinct()
    buyers = bought.groupBy("product_name").agg(F.count("*").alias("buyers"))
    customers = bought.agg(F.countDistinct("customer_id").alias("customers"))
    others = buyers.select(F.col("product_name").alias("other_product"), F.col("buyers").alias("other_buyers"))
    pairs = _pairs_in_baskets(bought).join(buyers, "product_name").join(others, "other_product")
    lift = F.col("both_buyers") * F.col("customers") / (F.col("buyers") * F.col("other_buyers"))
    return pairs.crossJoin(F.broadcast(customers)).select(
        "product_name", "other_product", "buyers", "other_buyers", "both_buyers",
        (F.col("both_buyers") / F.col("buyers")).alias("confidence"), lift.alias("lift"))


PRODUCT_AFFINITY_SQL = over_clean("""
, bought AS (SELECT DISTINCT customer_id, product_name FROM clean_sales),
buyers AS (SELECT product_name, count(*) AS buyers FROM bought GROUP BY product_name),
pairs AS (
    SELECT a.product_name, b.product_name AS other_product, count(*) AS both_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name GROUP BY ALL)
SELECT p.product_name, other_product, a.buyers, b.buyers AS other_buyers, both_buyers, both_buyers / a.buyers AS confidence,
       both_buyers * (SELECT count(DISTINCT customer_id) FROM clean_sales) / (a.buyers * b.buyers) AS lift
FROM pairs p JOIN buyers a ON a.product_name = p.product_name JOIN buyers b ON b.product_name = other_product""")


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order and months since then: customers who ordered, their share of all, and their spend."""
    dated = clean_orders(spark, source_dir).where("order_date is not null")
    months = dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_sales").alias("spend"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = months.withColumn("first", first).groupBy(
        "first", (_month_number("month") - _month_number("first")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), money_sum("spend").alias("total_spend"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return months.withColumn("cohort_customers", everyone).select(
        F.date_format("first", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_spend")


CUSTOMER_RETENTION_COHORTS_SQL = over_clean("""
, dated AS (SELECT customer_id, order_month, net_sales, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
            FROM clean_sales WHERE order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(order_month || '-01' AS DATE))
                          AS INTEGER) AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_customers) AS retention,
       CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_spend
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, order_month""")

#: What is known about a customer on a given day, from the orders until then.
HABITS = ["orders", "recent_orders", "season_orders", "days_since", "days_known", "spend", "products"]


def _habits(orders: DataFrame, known: date) -> DataFrame:
    """One row per customer with orders until ``known``: their ``HABITS`` on that day."""
    age = F.datediff(F.lit(known), "order_date")
    return orders.where(F.col("order_date") <= F.lit(known)).groupBy("customer_id").agg(
        F.log1p(F.count("*")).alias("orders"), F.log1p(F.count_if(age < 180)).alias("recent_orders"),
        F.log1p(F.count_if(F.month("order_date") >= 10)).alias("season_orders"),
        F.log1p(F.min(age)).alias("days_since"), F.log1p(F.max(age)).alias("days_known"),
        F.log1p(F.greatest(F.sum("net_sales").cast("double"), F.lit(0.0))).alias("spend"),
        F.log1p(F.approx_count_distinct("product_name")).alias("products"))


def _returning(habits: DataFrame, orders: DataFrame, after: date, until: date) -> DataFrame:
    """``returned`` for every customer of ``habits``: an order after one day and until another."""
    days = F.col("order_date")
    later = orders.where((days > F.lit(after)) & (days <= F.lit(until))).select("customer_id").distinct()
    return habits.join(later.withColumn("returned", F.lit(True)), "customer_id", "left").withColumn(
        "returned", F.coalesce("returned", F.lit(False)))


def customer_return_prediction(spark: SparkSession, source_dir: str, cutoff: date = date(2024, 9, 30),
                               until: date = date(2024, 12, 31)) -> DataFrame:
    """The chance that each customer known at the cutoff orders again until a later day, and whether they did.

    The model learns from the same season a year before: habits until then and
    who came back within it.  Nothing dated after the cutoff reaches it.  With no
    such year, or one in which all customers did the same, everyone gets their
    common share.
    """
    orders = clean_orders(spark, source_dir).select("customer_id", "order_date", "net_sales", "product_name")
    before, season_end = (day.replace(year=day.year - 1) for day in (cutoff, until))
    examples = _returning(_habits(orders, before), orders, before, season_end)
    known = _returning(_habits(orders, cutoff), orders, cutoff, until)
    share = examples.agg(F.avg(F.col("returned").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return known.select("customer_id", "returned", F.lit(0.5 if share is None else share).alias("probability"))
    assembler = VectorAssembler(inputCols=HABITS, outputCol="habits")
    examples = assembler.transform(examples).withColumn("label", F.col("returned").cast("double"))
    scaler = StandardScaler(inputCol="habits", outputCol="scaled", withMean=True).fit(examples)
    model = LogisticRegression(featuresCol="scaled", regParam=0.001).fit(scaler.transform(examples))
    predicted = model.transform(scaler.transform(assembler.transform(known)))
    return predicted.select("customer_id", "returned", vector_to_array("probability")[1].alias("probability"))


def customer_value_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by spend, classed by the share of all sales that those before them hold: A below 80%, B below 95%."""
    spend = clean_orders(spark, source_dir).groupBy("customer_id").agg(money_sum("net_sales").alias("total_spend"))
    ranked = rank_with_running_total(spend, [F.desc("total_spend"), F.asc("customer_id")], "total_spend")
    everything = ranked.agg(F.sum("total_spend").alias("everything"))
    before = 100 * (F.col("running_total") - F.col("total_spend"))
    some = F.col("everything") > 0
    return ranked.crossJoin(F.broadcast(everything)).select(
        "customer_id", "total_spend", F.col("position").cast("bigint").alias("spend_rank"),
        F.when(some, F.col("running_total").cast("double") / F.col("everything").cast("double")).alias("cumulative_share"),
        F.when(some & (before < 80 * F.col("everything")), "A").when(some & (before < 95 * F.col("everything")), "B")
        .otherwise("C").alias("value_class"))


CUSTOMER_VALUE_CLASSES_SQL = over_clean("""
, spend AS (SELECT customer_id, sum(net_sales) AS total_spend FROM clean_sales GROUP BY customer_id),
ranked AS (
    SELECT *, row_number() OVER w AS spend_rank, sum(total_spend) OVER w AS running, sum(total_spend) OVER () AS everything
    FROM spend WINDOW w AS (ORDER BY total_spend DESC, customer_id ROWS UNBOUNDED PRECEDING))
SELECT customer_id, CAST(total_spend AS DECIMAL(22,2)) AS total_spend, spend_rank,
       CASE WHEN everything > 0 THEN CAST(running AS DOUBLE) / CAST(everything AS DOUBLE) END AS cumulative_share,
       CASE WHEN everything <= 0 THEN 'C' WHEN (running - total_spend) * 100 < everything * 80 THEN 'A'
            WHEN (running - total_spend) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS value_class
FROM ranked""")


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def product_recommendations(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """For every customer the products not bought yet that buyers of one of their products most often buy.

    Of a product's partners, best first, a customer with b products needs only the
    first b - 1 + ``count``: at most b - 1 of these are bought already, so the rest
    fills the list, and no later partner can rank above it.

    Each product is its own partner too, with a confidence above all others: this
    marks what a customer has bought.  Baskets are dealt out by customer once, and
    all that is made from them stays where it is.
    """
    bought = _staged(clean_orders(spark, source_dir).select("customer_id", "product_name").distinct(), "bought-products")
    buyers = bought.groupBy("product_name").agg(F.count("*").alias("buyers"))
    best_first = Window.partitionBy("because_of").orderBy(F.desc("confidence"), "product_name")
    partners = _pairs_in_baskets(bought).join(buyers, "product_name").select(
        F.col("product_name").alias("because_of"), F.col("other_product").alias("product_name"),
        (F.col("both_buyers") / F.col("buyers")).alias("confidence")).withColumn("place", F.row_number().over(best_first))
    own = buyers.select(F.col("product_name").alias("because_of"), "product_name", F.lit(BOUGHT).alias("confidence"),
                        F.lit(0).alias("place"))
    partners = _staged(partners.unionByName(own), "product-partners")
    customer = Window.partitionBy("customer_id")
    owned = bought.where("customer_id is not null").repartition(1 + bought.count() // BASKET_ROWS, "customer_id").select(
        "customer_id", F.col("product_name").alias("because_of"), (F.count("*").over(customer) - 1 + count).alias("needed"))
    offers = join_small(owned, partners, "because_of", "inner").where("place <= needed").groupBy(
        "customer_id", "product_name").agg(F.min(F.struct((-F.col("confidence")).alias("below"), "because_of")).alias("best"))
    ranks = customer.orderBy("best.below", "product_name")
    return (offers.where(F.col("best.below") > -BOUGHT)
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= count)
            .select("customer_id", "rank", "product_name", (-F.col("best.below")).alias("confidence"), "best.because_of"))


PRODUCT_RECOMMENDATIONS_SQL = over_clean("""
, bought AS (SELECT DISTINCT customer_id, product_name FROM clean_sales),
buyers AS (SELECT product_name, count(*) AS buyers FROM bought GROUP BY product_name),
pairs AS (
    SELECT a.product_name AS because_of, b.product_name, count(*) / any_value(buyers) AS confidence
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
    JOIN buyers ON buyers.product_name = a.product_name GROUP BY ALL),
offers AS (
    SELECT customer_id, p.product_name, confidence, because_of
    FROM bought JOIN pairs p ON because_of = bought.product_name
    WHERE NOT EXISTS (FROM bought own WHERE own.customer_id = bought.customer_id AND own.product_name = p.product_name)
    QUALIFY row_number() OVER (PARTITION BY customer_id, p.product_name ORDER BY confidence DESC, because_of) = 1)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_name, confidence, because_of
FROM offers WINDOW w AS (PARTITION BY customer_id ORDER BY confidence DESC, product_name) QUALIFY rank <= 5""")
