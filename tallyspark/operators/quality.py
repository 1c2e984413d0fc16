"""Data-quality operators: profiles, batch audits, reference checks and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import order_month, order_year, parse_iso_date, weekday_name
from tallyspark.functions.text import normalize_label
from tallyspark.functions.numeric import money_sum
from tallyspark.operators.copies import copy_counts
from tallyspark.operators.joins import join_small, lookup_join
from tallyspark.operators.quantiles import interpolate, order_statistics
from tallyspark.session import new_work_dir
from tallyspark.sources.sinks import write_parquet


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name, non-null count and total rows (one pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return (counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows"))
                  .select("position", "column_name", "data_type", "non_null", "rows")
                  .orderBy("position"))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, plus a ``*`` row with their sum (one pass)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    total = F.struct(F.lit("*").alias("column_name"),
                     sum((F.col(f"_n{i}") for i in range(len(df.columns))), F.lit(0)).cast("long")
                     .alias("null_count"))
    return counts.select(F.inline(F.array(*entries, total)))


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each group of rows equal in every column."""
    return copy_counts(df).agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))


def category_spellings(raw: DataFrame, col: str = "category") -> DataFrame:
    """Every distinct raw category text and its cleaned form."""
    return (raw.select(F.col(col).alias("raw_category")).distinct()
               .withColumn("category", normalize_label("raw_category")))


def date_readings(raw: DataFrame, col: str = "order_date") -> DataFrame:
    """Every distinct raw date text, its strict ISO reading and calendar columns."""
    d = raw.select(F.col(col).alias("raw_text")).distinct().withColumn("order_date", parse_iso_date("raw_text"))
    return d.withColumns({"order_month": order_month("order_date"), "order_year": order_year("order_date"),
                          "order_weekday": weekday_name("order_date")})


def latest_versions(rows: DataFrame, key: str = "order_id", version: str = "batch_id") -> DataFrame:
    """One row per ``key``: the row with the largest ``version``.

    Rows sharing key and version are copies; the remaining columns break any
    tie so the result never depends on row order.  An aggregation (with a
    partial step on each task) rather than a sort of every key's rows.
    """
    others = [c for c in rows.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [version] + others]) \
               .select(*rows.columns)


def merge_latest(target: DataFrame, updates: DataFrame, key: str = "order_id",
                 version: str = "batch_id") -> DataFrame:
    """Upsert ``updates`` into ``target``, keeping the latest version of every key.

    Applying batches in any order, or one batch twice, gives the same table.
    """
    return latest_versions(target.unionByName(updates.select(*target.columns)), key, version)


#: Bits that mark keys in doubt; the marks take 32 MB at most, however many keys there are.
MARK_BITS = 2 ** 28


def _keys_in_doubt(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Bitmaps that mark the hash of every key whose row in ``after`` has no equal in ``before``.

    Only a hash of the key and one of the whole row are shuffled.  An altered row
    goes unnoticed if its 64-bit hash stays the same: one in 10**19.
    """
    # A hash passes over nulls, so where they are is hashed too.
    hashes = [_mark(key).alias("_mark"), F.xxhash64(*after.columns, *[F.col(c).isNull() for c in after.columns]).alias("_hash")]
    # Hashes don't compress, so Spark takes them for smaller than they are and might send them all to every executor.
    held = before.select(*hashes).hint("merge")
    differing = after.select(*hashes).join(held, ["_mark", "_hash"], "left_anti")
    marks = differing.groupBy(F.bitmap_bucket_number("_mark").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_marks"))
    path = new_work_dir(after.sparkSession, "keys-in-doubt")
    write_parquet(marks, path)
    return after.sparkSession.read.parquet(path)


def _mark(key: list[str]) -> Column:
    return F.pmod(F.hash(*key).cast("long"), F.lit(MARK_BITS))


def _marked(rows: DataFrame, key: list[str], marks: DataFrame) -> DataFrame:
    """The rows whose key is marked."""
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(_mark(key)), "_bit": F.bitmap_bit_position(_mark(key))})
    byte = F.expr("cast(conv(hex(substring(_marks, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    return (placed.join(F.broadcast(marks), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
                  .select(*rows.columns))


def row_changes(before: DataFrame, after: DataFrame, key: list[str], part: str) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values, with ``change`` = added or changed.

    ``key`` is unique in both tables; nulls are equal.  ``part`` is a column of the
    key with few values, such as the export: rows of parts that ``before`` lacks
    are new without a look at the others.  Of the rest, only rows whose hash
    differs, and a few that are taken for such, are compared in full.
    """
    parts = before.select(part).distinct().withColumn("_known", F.lit(True))
    after_parts = join_small(after, parts, part, "left")
    new = after_parts.where(F.col("_known").isNull()).select(*after.columns, F.lit("added").alias("change"))
    after = after_parts.where("_known").select(*after.columns)
    marks = _keys_in_doubt(before, after, key)
    before, after = _marked(before, key, marks), _marked(after, key, marks)

    old = before.select(*[F.col(c).alias(f"_key_{c}") for c in key], F.struct(*after.columns).alias("_before"))
    same_key = [F.col(c) == F.col(f"_key_{c}") for c in key]
    joined = after.join(old, same_key, "left").where(~F.struct(*after.columns).eqNullSafe(F.col("_before")))
    return new.unionByName(joined.select(
        *after.columns, F.when(F.col("_before").isNull(), "added").otherwise("changed").alias("change")))


def merge_versions(history: DataFrame | None, rows: DataFrame, key: str = "order_id", batch: str = "batch_id",
                   exported: str = "exported_at") -> DataFrame:
    """Merge exported ``rows`` into a history with one row per version of a key and its period of validity.

    A row starts a version if it differs from the key's row before it in more
    than ``batch`` and ``exported``.  ``history`` is an earlier result or None.
    """
    values = [c for c in rows.columns if c not in (key, batch, exported)]
    if history is not None:
        rows = history.withColumnRenamed("valid_from", exported).select(*rows.columns).unionByName(rows)
    in_order = Window.partitionBy(key).orderBy(batch)
    changed = ~F.struct(*values).eqNullSafe(F.lag(F.struct(*values)).over(in_order))
    return (rows.withColumn("_starts", changed).where("_starts").select(
        key, F.row_number().over(in_order).alias("version"), F.col(exported).alias("valid_from"),
        F.lead(exported).over(in_order).alias("valid_to"), batch, *values))


def export_batch_audit(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per export batch: rows, exact repeats, unreadable dates, nulls, late and re-sent rows.

    Re-sends are found on (order, batch) counts, so the window over each
    order holds at most one row per batch however often an order repeats.
    """
    parsed = parse_iso_date("order_date")
    base = raw.select("batch_id", "exported_at", "city", "unit_price", "discount_percent", "ship_mode",
                      "customer_rating", parsed.alias("_d")).groupBy("batch_id").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d").isNull()).alias("bad_dates"),
        F.count_if(F.col("city").isNull()).alias("null_city"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(F.col("discount_percent").isNull()).alias("null_discount"),
        F.count_if(F.col("ship_mode").isNull()).alias("null_ship_mode"),
        F.count_if(F.col("customer_rating").isNull()).alias("null_rating"),
        F.count_if(F.col("_d").isNotNull()
                   & (F.datediff(F.to_date("exported_at"), F.col("_d")) > late_days)).alias("late_rows"))
    per_order_batch = raw.groupBy("order_id", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    first_batch = F.min("batch_id").over(Window.partitionBy("order_id"))
    resent = (per_order_batch.withColumn("_first", first_batch).where(F.col("batch_id") > F.col("_first"))
              .groupBy("batch_id").agg(F.sum("_n").alias("resent_rows")))
    repeats = (copy_counts(raw)
                  .groupBy("batch_id").agg(F.sum(F.col("count") - 1).cast("long").alias("repeated_rows")))
    return (base.join(repeats, "batch_id", "left").join(resent, "batch_id", "left")
                .select("batch_id", "exported_at", "rows", F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
                        "bad_dates", "null_city", "null_price", "null_discount", "null_ship_mode",
                        "null_rating", "late_rows", F.coalesce("resent_rows", F.lit(0)).cast("long").alias("resent_rows"))
                .orderBy("batch_id"))


#: Customers in doubt that are sent to every executor; more join by a shuffle.
MAX_DOUBTFUL = 1_000_000


def _doubtful_customers(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers of the orders that have no profile, or another segment there than in some order."""
    prof = profiles.select("customer_id", F.col("customer_segment").alias("_profile_segment"),
                           F.lit(True).alias("_known_customer"))
    seen = orders.select("customer_id", "customer_segment").where("customer_id is not null").distinct()
    doubtful = seen.join(prof, "customer_id", "left").where(
        F.col("_known_customer").isNull() | (F.col("customer_segment") != F.col("_profile_segment")))
    doubtful = doubtful.select("customer_id", "_profile_segment", F.coalesce("_known_customer", F.lit(False)).alias("_known_customer"))
    path = new_work_dir(orders.sparkSession, "doubtful-customers")
    write_parquet(doubtful.distinct(), path)
    return orders.sparkSession.read.parquet(path)


def conformance_problems(orders: DataFrame, catalog: DataFrame, cities: DataFrame,
                         profiles: DataFrame) -> DataFrame:
    """Order rows that break the reference tables, one row per (order row, problem).

    The catalog and city tables are small and broadcast after a size check.
    The customer table grows with the business, so it first meets the customers
    and segments of the orders alone; the whole order rows then join only the
    customers in doubt, by broadcast if these are few, else by a shuffle with
    hot customers (such as the bulk reseller) salted across tasks.
    """
    cat = catalog.select("product_name", F.col("category").alias("_cat_category"), F.lit(True).alias("_known_product"))
    cit = cities.select("city", F.col("region").alias("_city_region"))
    joined = join_small(join_small(orders, cat, "product_name", "left"), cit, "city", "left")
    joined = lookup_join(joined, _doubtful_customers(orders, profiles), "customer_id", "left", row_limit=MAX_DOUBTFUL)
    problem = F.array_compact(F.array(
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("_known_product") & (F.col("category") != F.col("_cat_category")), F.lit("category_mismatch")),
        F.when(F.col("city").isNotNull() & F.col("_city_region").isNotNull()
               & (F.col("region") != F.col("_city_region")), F.lit("region_mismatch")),
        F.when(F.col("city").isNotNull() & F.col("_city_region").isNull(), F.lit("unknown_city")),
        F.when(F.col("customer_id").isNull() | ~F.col("_known_customer"), F.lit("unknown_customer")),
        F.when(F.col("_known_customer") & (F.col("customer_segment") != F.col("_profile_segment")),
               F.lit("segment_mismatch"))))
    return (joined.withColumn("problem", F.explode(problem))
                  .drop("_cat_category", "_known_product", "_city_region", "_profile_segment", "_known_customer"))


def amount_mismatches(rows: DataFrame) -> DataFrame:
    """(order_id, batch_id, check) for rows whose amounts do not reconcile.

    Rows without a price or discount percent are skipped.  Comparisons are
    exact decimals; the discount is rounded to 2 places half up.
    """
    ok = rows.where(F.col("unit_price").isNotNull() & F.col("discount_percent").isNotNull())
    discount = F.round(F.col("gross_sales") * F.col("discount_percent") / 100, 2)
    checks = F.array_compact(F.array(
        F.when(F.col("gross_sales") != F.col("unit_price") * F.col("quantity"), F.lit("gross")),
        F.when(F.col("discount_amount") != discount, F.lit("discount")),
        F.when(F.col("net_sales") != F.col("gross_sales") - F.col("discount_amount"), F.lit("net"))))
    return (ok.select("order_id", "batch_id", F.explode(checks).alias("check")).distinct())


def enrich_orders(clean: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach signup date and home city by customer, and the price band by product."""
    prof = profiles.select("customer_id", "signup_date", "home_city")
    band = catalog.select("product_name", "price_low", "price_high")
    out = join_small(lookup_join(clean, prof, "customer_id", "left"), band, "product_name", "left")
    in_band = (F.col("unit_price") >= F.col("price_low")) & (F.col("unit_price") <= F.col("price_high"))
    return out.select("order_id", "batch_id", "customer_id", "signup_date", "home_city", "product_name",
                      "price_low", "price_high", in_band.alias("price_in_band"))


def batch_freshness(raw: DataFrame) -> DataFrame:
    """Per export batch: how many days old its dated order rows are when exported.

    Lag = export day minus order day; the median is exact (linear
    interpolation), computed per batch without gathering a batch into one task.
    """
    lagged = raw.select("batch_id", "exported_at",
                        F.datediff(F.to_date("exported_at"), parse_iso_date("order_date")).alias("lag"))
    basic = lagged.groupBy("batch_id").agg(
        F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("dated_rows"), F.min("lag").alias("min_lag_days"), F.max("lag").alias("max_lag_days"))
    med = order_statistics(lagged, "lag", [0.5], by=["batch_id"]).select("batch_id", interpolate().alias("median_lag_days"))
    return (basic.join(med, "batch_id", "left")
                 .select("batch_id", "exported_at", "rows", "dated_rows", "min_lag_days", "median_lag_days",
                         "max_lag_days")
                 .orderBy("batch_id"))


def signup_cohorts(clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per signup month: accounts opened, accounts with orders, their rows and spend,
    and rows dated before the account's signup day."""
    prof = profiles.select("customer_id", "signup_date",
                           F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
    accounts = prof.groupBy("signup_month").agg(F.count(F.lit(1)).alias("accounts"))
    joined = lookup_join(clean.select("customer_id", "order_date", "net_sales"), prof, "customer_id", "inner")
    activity = joined.groupBy("signup_month").agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("orders"),
        money_sum("net_sales").alias("total_sales"),
        F.count_if(F.col("order_date") < F.col("signup_date")).alias("orders_before_signup"))
    return (accounts.join(activity, "signup_month", "left")
                    .select("signup_month", "accounts", F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
                            F.coalesce("orders", F.lit(0)).alias("orders"),
                            F.coalesce("total_sales", F.lit(0).cast("decimal(22,2)")).alias("total_sales"),
                            F.coalesce("orders_before_signup", F.lit(0)).alias("orders_before_signup"))
                    .orderBy("signup_month"))


def price_band_drift(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and category: priced rows with a catalog band, and how many fall outside it."""
    band = catalog.select("product_name", "price_low", "price_high")
    rows = (join_small(clean.where(F.col("order_month").isNotNull() & F.col("unit_price").isNotNull()),
                       band, "product_name", "inner"))
    outside = (F.col("unit_price") < F.col("price_low")) | (F.col("unit_price") > F.col("price_high"))
    return (rows.groupBy("order_month", "category")
                .agg(F.count(F.lit(1)).alias("priced_rows"), F.count_if(outside).alias("outside_band"))
                .withColumn("outside_share", F.col("outside_band") / F.col("priced_rows"))
                .orderBy("order_month", "category"))


def repair_amounts(orders: DataFrame) -> DataFrame:
    """Restore quantity, price, discount percent and net sales from the other exported amounts of the row.

    ``gross_sales`` and ``discount_amount`` are taken as right.  Values that the
    others do not determine stay as they are; ``repaired`` names the altered ones.
    """
    cents = orders.withColumns({
        "_gross": F.expr("cast(gross_sales * 100 as bigint)"),
        "_price": F.expr("nullif(cast(unit_price * 100 as bigint), 0)"),
        "_units": F.expr("nullif(quantity, 0)"),
        "_percent": F.expr("round(100 * discount_amount / nullif(gross_sales, 0), 2)")})
    rules = {
        "quantity": ("quantity is not null and _gross % _price = 0 and _gross div _price > 0", "_gross div _price"),
        "unit_price": ("unit_price is null and net_sales = gross_sales - discount_amount and _gross % _units = 0",
                       "cast(_gross div _units as decimal(20)) / 100"),
        "discount_percent": ("discount_percent is null and _percent between 0 and 100", "_percent"),
        "net_sales": ("gross_sales - discount_amount is not null", "gross_sales - discount_amount"),
    }
    new = {name: F.when(F.expr(known), F.expr(value)).otherwise(F.col(name)).cast(orders.schema[name].dataType)
           for name, (known, value) in rules.items()}
    altered = F.concat_ws(",", *[F.when(~value.eqNullSafe(F.col(name)), name) for name, value in new.items()])
    kept = ["order_id", "batch_id", "quantity", "unit_price", "discount_percent", "gross_sales", "discount_amount", "net_sales"]
    return cents.select(*[new.get(name, F.col(name)).alias(name) for name in kept], altered.alias("repaired"))
