"""Rows of one captured table beside the rows of another that they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import integer_path
from changeflow.operators.bronze import to_bronze
from changeflow.operators.changes import changes
from changeflow.operators.ordered import with_prior_max
from changeflow.operators.state import latest


def _text_fields(df: DataFrame, image: str, fields: tuple[str, ...], integers: tuple[str, ...] = ()) -> DataFrame:
    """Add fields of a row image, parsed once; a value of another type reads NULL."""
    ddl = ", ".join([f"`{f}` variant" for f in fields] + [f"`{f}` bigint" for f in integers])
    parsed = df.select("*", F.inline(F.array(F.struct(F.from_json(image, ddl).alias("_image")))))

    def text(field: str) -> Column:
        value = F.col(f"_image.{field}")
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")).alias(field)

    return parsed.select(*df.columns, *map(text, fields), *(F.col(f"_image.{f}").alias(f) for f in integers))


def payments_with_customer(payments_feed: DataFrame, customers: DataFrame, parts: int | None = None) -> DataFrame:
    """Each payment change with its customer's country and status as they stood when
    it was committed.

    ``payments_feed`` holds the raw records of the payments topic, ``customers`` the
    distinct customer changes. The change that applies is the customer's last one
    with a smaller lsn; later ones never alter a row. Without one, or if it is a
    delete, the customer's columns are NULL. Every payment change with an image
    appears once.

    Payments and customer changes go through one scan ordered by customer and lsn,
    dealt out by ranges, so that a customer with very many changes is split.
    """
    rows = changes(to_bronze(payments_feed, "auto"), by=()).where("op != 'd' and after_json is not null and lsn is not null")
    paid = _text_fields(
        rows.select("lsn", F.col("id").alias("payment_id"), "op", "commit_ms", "after_json"),
        "after_json", ("currency", "state"), ("customer_id", "amount_cents"),
    ).drop("after_json")
    known = _text_fields(customers.select("id", "lsn", "op", "after_json"), "after_json", ("country", "status"))
    known = known.where("lsn is not null").select(
        F.col("id").alias("customer_id"), "lsn", F.lit(1).alias("is_customer"), F.struct("lsn", "op", "country", "status").alias("customer")
    )
    asked = paid.where("customer_id is not null").withColumn("is_customer", F.lit(0))
    scanned = with_prior_max(
        asked.unionByName(known, allowMissingColumns=True), ["customer_id"], ["lsn", "is_customer"], "customer", "then", parts
    ).where("is_customer = 0")
    out = scanned.unionByName(paid.where("customer_id is null"), allowMissingColumns=True)
    there = F.col("then.op") != "d"
    return out.select(
        "lsn", "payment_id", "op", "commit_ms", "customer_id", "amount_cents", "currency", "state",
        F.when(there, F.col("then.lsn")).alias("customer_lsn"),
        F.when(there, F.col("then.country")).alias("country"), F.when(there, F.col("then.status")).alias("status"),
    )


def orphans(children: DataFrame, customers: DataFrame) -> DataFrame:
    """Current child rows (``topic, id, after_json, lsn``) without a current customer, and why.

    ``no_reference``: the image names no customer; ``deleted``: the customer's last
    change is a delete; ``unknown``: there never was one. One left join tells the last
    two apart. Rows without a reference don't take part in it, so they can't pile up
    in one task. ``customers`` are the distinct customer changes.
    """
    rows = children.select("topic", "id", integer_path(F.col("after_json"), ["customer_id"]).alias("customer_id"), "lsn")
    last = latest(customers, ["id"], ["op"]).select(F.col("id").alias("customer_id"), F.col("op").alias("last_op"))
    named = rows.where("customer_id is not null").join(last, "customer_id", "left").where("last_op is null or last_op = 'd'")
    reason = F.when(F.col("last_op") == "d", "deleted").otherwise("unknown")
    columns = ["topic", "id", "customer_id", "lsn"]
    return named.select(*columns, reason.alias("reason")).unionByName(
        rows.where("customer_id is null").select(*columns, F.lit("no_reference").alias("reason"))
    )


def customer_overview(customers: DataFrame, addresses: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current customer with what the other tables say about them.

    All three are current states (``id, after_json, commit_ms``). ``cities`` are the distinct
    cities of a customer's addresses, ``totals`` the number and sum of their payments per
    currency and state; both are in order, and empty if there are none. Rows that name no
    current customer are left out. A missing field or one of another type reads NULL.

    Addresses and payments are added up per customer before they meet, so neither multiplies
    the other, and a customer with very many of them sends a few rows per task.
    """
    homes = _text_fields(addresses, "after_json", ("city",), ("customer_id",)).select("customer_id", "city", F.lit(True).alias("home"))
    paid = _text_fields(payments, "after_json", ("currency", "state"), ("customer_id", "amount_cents")).select(
        "customer_id", "currency", "state", F.col("amount_cents").cast("decimal(20,0)").alias("amount"), "commit_ms", F.lit(False).alias("home")
    )
    rows = homes.unionByName(paid, allowMissingColumns=True).where("customer_id is not null")
    parts = rows.groupBy("customer_id", "home", "city", "currency", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,0)").alias("amount"), F.max("commit_ms").alias("last_ms")
    )
    total = F.struct("currency", "state", F.col("n").alias("payments"), F.col("amount").alias("amount_cents"))
    related = parts.groupBy(F.col("customer_id").alias("id")).agg(
        F.sum(F.when(F.col("home"), F.col("n"))).alias("addresses"),
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.sum(F.when(~F.col("home"), F.col("n"))).alias("payments"),
        F.max("last_ms").alias("last_payment_ms"),
        F.sort_array(F.collect_list(F.when(~F.col("home"), total))).alias("totals"),
    )
    own = _text_fields(customers.select("id", "after_json"), "after_json", ("name", "email", "country", "status"), ("balance_cents",))
    none = lambda c: F.coalesce(c, F.array().cast(related.schema[c].dataType)).alias(c)
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return own.join(related, "id", "left").select(
        "id", "name", "email", "country", "status", "balance_cents",
        number("addresses"), none("cities"), number("payments"), "last_payment_ms", none("totals"),
    )
