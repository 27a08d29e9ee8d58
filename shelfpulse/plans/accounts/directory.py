"""Account and organization reports across the catalogue and the directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    lower,
    months_between,
    sequence,
    size,
    sort_array,
    trim,
    when,
    year,
)

from shelfpulse.functions.columns import zero_if_null
from shelfpulse.functions.dates import utc_day, utc_month
from shelfpulse.functions.object_ids import creation_time, is_object_id
from shelfpulse.functions.text import null_if_empty
from shelfpulse.operators.catalog import count_downloads, flatten_downloads
from shelfpulse.operators.joins import join_dimension
from shelfpulse.operators.names import ORGANIZATION
from shelfpulse.sources.tables import Tables

GROWTH_TABLES = ("platform_users", "directory_users", "directory_resources")


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directory accounts and resources per organization, including unknown organizations."""
    tables = Tables(spark, data_dir)
    key = "organization_id"
    users = (
        tables.read("directory_users")
        .filter(col("organization").isNotNull())
        .groupBy(col("organization").alias(key))
        .agg(count("*").alias("users"))
    )
    resources = (
        tables.read("directory_resources")
        .select("status", array_distinct(array_compact("organizations")).alias("ids"))
        .select("status", size("ids").alias("owners"), "ids")
        .select("status", "owners", explode("ids").alias(key))
        .groupBy(key)
        .agg(
            count("*").alias("resources"),
            count_if(col("status") == "active").alias("active_resources"),
            count_if(col("owners") > 1).alias("shared_resources"),
        )
    )
    counts = zero_if_null("users", "resources", "active_resources", "shared_resources")
    joined = (
        _organizations(tables).join(users, key, "full").join(resources, key, "full")
    )
    return joined.select(key, _organization_name(), "type", *counts)


def signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative account and resource growth from ObjectId timestamps."""
    tables = Tables(spark, data_dir)
    id_dfs = [
        tables.read(name).select(lit(name).alias("table_name"), "_id")
        for name in GROWTH_TABLES
    ]
    month_window = Window.partitionBy("table_name").orderBy("month")
    gap_months = (
        months_between(lead("month").over(month_window), "month").cast("int") - 1
    )
    return (
        reduce(DataFrame.union, id_dfs)
        .filter(is_object_id("_id"))
        .groupBy("table_name", utc_month(creation_time("_id")).alias("month"))
        .agg(count("*").alias("created"))
        .withColumns(
            {"total": F.sum("created").over(month_window), "quiet": gap_months}
        )
        .withColumn("later", explode(sequence(lit(0), coalesce("quiet", lit(0)))))
        .select(
            "table_name",
            add_months("month", "later").alias("month"),
            when(col("later") == 0, col("created")).otherwise(0).alias("created"),
            "total",
        )
    )


def account_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each directory account to catalogue accounts by email and sum their downloads.

    Emails are trimmed and lowercased before matching. Ids are collected only for emails in the
    directory, which avoids a huge array for a placeholder shared by many catalogue accounts.
    """
    tables = Tables(spark, data_dir)
    email = _normalized_email()
    directory = tables.read("directory_users").select("_id", "organization", email)
    accounts = tables.read("platform_users").select(col("_id").alias("user_id"), email)
    matches = (
        join_dimension(
            accounts, directory.select("address").distinct(), "address", "left_semi"
        )
        .join(count_downloads(tables.read("downloads"), "user_id"), "user_id", "left")
        .groupBy("address")
        .agg(
            sort_array(collect_list("user_id")).alias("platform_ids"),
            F.sum("downloads").alias("downloads"),
        )
    )
    return join_dimension(directory, matches, "address", "left").select(
        "_id",
        "organization",
        coalesce("platform_ids", array()).alias("platform_ids"),
        *zero_if_null("downloads"),
    )


def organization_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly downloads by each organization's members, to show who uses the catalogue.

    A catalogue account belongs to the organizations of all directory accounts with the same email,
    and its downloads count toward each. Unmatched downloads are grouped under a null organization.
    """
    tables = Tables(spark, data_dir)
    key = "organization_id"
    directory = tables.read("directory_users").select(
        _normalized_email(), col("organization").alias(key)
    )
    accounts = tables.read("platform_users").select(
        col("_id").alias("user_id"), _normalized_email()
    )
    members = join_dimension(accounts, directory.dropna().distinct(), "address")
    counts = (
        flatten_downloads(tables.read("downloads"))
        .join(members, "user_id", "left")
        .groupBy(key, year(utc_day("timestamp")).alias("year"))
        .agg(
            count("*").alias("downloads"),
            count_distinct("user_id").alias("downloaders"),
            count_distinct("cuid").alias("objects"),
        )
    )
    return counts.join(_organizations(tables), key, "left").select(
        key, "year", _organization_name(), "type", "downloads", "downloaders", "objects"
    )


def _normalized_email() -> Column:
    return null_if_empty(lower(trim("email"))).alias("address")


def _organizations(tables: Tables) -> DataFrame:
    lookup_df = tables.lookups(ORGANIZATION.kind)
    return lookup_df.select(col("_id").alias("organization_id"), "kind", "name", "type")


def _organization_name() -> Column:
    """Return the name after a join to ``_organizations``, with a fallback label for unknown ids."""
    is_unknown = col("kind").isNull() & col("organization_id").isNotNull()
    label = ORGANIZATION.unknown_label("organization_id")
    return when(is_unknown, label).otherwise(col("name")).alias("name")
