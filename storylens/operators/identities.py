"""Linking browsers of one person, and erasing readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.functions import param_int
from storylens.operators.graph import connected_components


def reader_identities(events: DataFrame) -> DataFrame:
    """Each browser's person: browsers belong together if a chain of shared accounts joins them.

    An account links its browsers to the smallest of them, so an account with many
    browsers gives as many links, not all their pairs.  ``person_id`` is the person's
    smallest browser id; ``browsers`` and ``accounts`` count the person's.
    """
    known = events.where(F.col("user_pseudo_id").isNotNull())
    browsers = known.select("user_pseudo_id").distinct()
    logins = known.select(param_int("dti_id").alias("account"), "user_pseudo_id").where("account is not null").distinct()
    accounts = logins.groupBy("account").agg(F.min("user_pseudo_id").alias("first"))
    roots = connected_components(logins.join(accounts, "account").select("user_pseudo_id", "first"))
    person = F.coalesce("root", "user_pseudo_id").alias("person_id")
    members = browsers.join(roots, F.col("user_pseudo_id") == F.col("node"), "left").select("user_pseudo_id", person)
    owned = accounts.join(roots, F.col("first") == F.col("node"), "left").groupBy(F.coalesce("root", "first").alias("person_id")).agg(F.count("*").alias("accounts"))
    people = members.groupBy("person_id").agg(F.count("*").alias("browsers")).join(owned, "person_id", "left")
    return members.join(people, "person_id").select("user_pseudo_id", "person_id", "browsers", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def absent_readers(events: DataFrame, days: int = 60) -> DataFrame:
    """Browsers (``reader``) last seen more than ``days`` days before the newest export day."""
    newest = events.agg(F.max("event_day")).first()[0]
    last = events.where(F.col("user_pseudo_id").isNotNull()).groupBy(F.col("user_pseudo_id").alias("reader")).agg(F.max("event_day").alias("last"))
    return last.where(F.col("last") < F.lit(newest and newest - dt.timedelta(days=days)).cast("date")).select("reader")


def without_readers(table: DataFrame, id_column: str, readers: DataFrame) -> DataFrame:
    """The rows of ``table`` that belong to none of ``readers``; rows without an id stay."""
    return table.join(readers, F.col(id_column) == F.col("reader"), "left_anti")


def erasure_counts(table: DataFrame, id_column: str, readers: DataFrame) -> DataFrame:
    """One row: the table's rows, those of ``readers`` (distinct ids), and how many of them have any."""
    ids = table.groupBy(F.col(id_column).alias("id")).agg(F.count("*").alias("rows"))
    marked = ids.join(readers, F.col("id") == F.col("reader"), "left")
    gone = F.col("reader").isNotNull()
    return marked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.when(gone, F.col("rows"))), F.lit(0)).alias("rows_erased"),
        F.count_if(gone).alias("readers_erased"),
    )
