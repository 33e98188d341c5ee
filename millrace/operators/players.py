"""Player figures from daily merged game records: profiles, retention of new roles and revenue.

A record's ``fields`` hold the rule's second group, the server id, then the
groups from the third on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.text import to_int
from millrace.operators.sets import tagged_union

LOGIN_LOG, PAY_LOG, CHAT_LOG, SNAPSHOT_LOG = "game.login", "game.pay", "game.chat", "game.rolesnap"
AMOUNT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _group(number: int) -> Column:
    """The text of the rule's second group or a later one."""
    return F.get("fields", F.lit(0 if number == 2 else number - 1))


def role_activity(daily: DataFrame) -> DataFrame:
    """What player roles did, in one table: ``activity`` says which log a row comes from.

    Logins and snapshots also tell the role's level.
    """
    def log(name: str, role: int, level: int | None = None) -> DataFrame:
        rows = daily.where(F.col("log_name") == name).select(_group(role).alias("role"), "server_id", "log_date", "fields")
        return (rows.withColumn("level", to_int(_group(level))) if level else rows).drop("fields")

    return tagged_union({"login": log(LOGIN_LOG, 3, 6), "payment": log(PAY_LOG, 4), "message": log(CHAT_LOG, 3),
                         "snapshot": log(SNAPSHOT_LOG, 2, 4)}, "activity")


def role_profiles(activity: DataFrame) -> DataFrame:
    """One row per role: how often it did what, on how many servers, its highest level, first and last day."""
    times = lambda name: F.count_if(F.col("activity") == name)
    day = F.when(F.try_to_date("log_date", "yyyy-MM-dd").isNotNull(), F.col("log_date"))
    return activity.groupBy("role").agg(
        times("login").alias("logins"), times("payment").alias("payments"), times("message").alias("messages"),
        times("snapshot").alias("snapshots"), F.count_distinct("server_id").alias("servers"),
        F.max("level").cast("bigint").alias("top_level"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def role_retention(daily: DataFrame) -> DataFrame:
    """Of the roles first seen on a day, how many log in again how many days later."""
    days = daily.where(F.col("log_name") == LOGIN_LOG).select(
        _group(3).alias("role"), F.try_to_date("log_date", "yyyy-MM-dd").alias("day")).where("day is not null").distinct()
    first = F.min("day").over(Window.partitionBy("role"))
    since = days.withColumn("cohort", first).groupBy("cohort", F.date_diff("day", "cohort").alias("days_since")).agg(
        F.count(F.lit(1)).alias("roles"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("roles"))).over(Window.partitionBy("cohort"))
    return since.withColumn("cohort_roles", size).select(
        F.col("cohort").cast("string").alias("cohort_day"), "days_since", "roles", "cohort_roles",
        (F.col("roles") / F.col("cohort_roles")).alias("share"))


def payments(daily: DataFrame) -> DataFrame:
    """Payment records with role, amount and currency; ``amount`` is null where it is no decimal number."""
    text = _group(5)
    return daily.where(F.col("log_name") == PAY_LOG).select(
        "log_date", "server_id", _group(4).alias("role"), text.alias("amount_text"), _group(6).alias("currency"),
        F.when(text.rlike(AMOUNT), text.try_cast("decimal(28,6)")).alias("amount"))


def server_revenue(daily: DataFrame) -> DataFrame:
    """Payments, paying roles and revenue per day, server and currency."""
    return payments(daily).where("amount is not null").groupBy("log_date", "server_id", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("role").alias("payers"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))


def cohort_revenue(daily: DataFrame) -> DataFrame:
    """What the roles first seen on a day have paid by each later day on which any of them paid.

    Records without a real date and payments without a readable amount count
    nowhere.  Each role is first reduced to one row per day and currency.
    """
    logins = daily.where(F.col("log_name") == LOGIN_LOG).select(_group(3).alias("role"), "log_date")
    paid = payments(daily).where("amount is not null").select("role", "log_date", "currency", "amount")
    days = (tagged_union({"login": logins, "payment": paid}, "activity")
            .withColumn("day", F.try_to_date("log_date", "yyyy-MM-dd")).where("day is not null")
            .groupBy("role", "activity", "currency", "day").agg(F.sum("amount").alias("amount")))
    role, bought = Window.partitionBy("role"), Window.partitionBy("role", "activity", "currency")
    marked = days.select(
        "activity", "currency", "day", "amount", F.min("day").over(role).alias("cohort"),
        (F.row_number().over(role.orderBy("day", "activity", "currency")) == 1).alias("new_role"),
        (F.col("day") == F.min("day").over(bought)).alias("new_payer"))
    totals = marked.groupBy("cohort", "activity", "currency", "day").agg(
        F.count_if("new_role").alias("roles"), F.count_if("new_payer").alias("payers"), F.sum("amount").alias("revenue"))
    sized = totals.withColumn("cohort_roles", F.sum("roles").over(Window.partitionBy("cohort")))
    so_far = Window.partitionBy("cohort", "currency").orderBy("day")
    return sized.where("activity = 'payment'").select(
        F.col("cohort").cast("string").alias("cohort_day"), "currency", F.date_diff("day", "cohort").alias("days_since"),
        "cohort_roles", F.sum("payers").over(so_far).alias("payers"),
        F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("revenue")).withColumn(
        "revenue_per_role", F.col("revenue").cast("double") / F.col("cohort_roles"))
