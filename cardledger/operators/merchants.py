"""Merchants whose names are spelled in many ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.components import connected_components

NAME_CHARS = 30
#: Share of two names' different three-letter pieces that both must hold to be alike.
ALIKE = 0.75


def spelled_name(description: str = "description") -> Column:
    """The letters of a description in upper case, other characters as single spaces, at most 30 in all."""
    letters = F.trim(F.regexp_replace(F.upper(F.col(description)), r"\P{L}+", " "))
    return F.trim(F.left(letters, F.lit(NAME_CHARS)))


def _pieces(name: str) -> Column:
    """The different substrings of three characters."""
    starts = F.sequence(F.lit(1), F.length(name) - 2)
    return F.array_distinct(F.transform(starts, lambda start: F.substring(F.col(name), start, F.lit(3))))


def alike_names(names: DataFrame, share: float = ALIKE) -> DataFrame:
    """(a, b): all pairs of different names of which at least ``share`` of the pieces found in either are in both.

    A name's pieces are sorted, the rarest first. Names that are alike must
    meet in one of their first few pieces, so only these are joined, and
    frequent pieces bring few names together. Of the names that meet, those
    whose later pieces can't suffice are left out before pieces are compared.
    """
    pieces = names.where(F.length("name") >= 3).select("name", F.explode(_pieces("name")).alias("piece"))
    frequency = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    sorted_pieces = F.array_sort(F.collect_list(F.struct("n", "piece")))["piece"]
    ranked = pieces.join(frequency, "piece").groupBy("name").agg(sorted_pieces.alias("pieces")).withColumn("size", F.size("pieces"))
    # A little less than the exact product, so that rounding never shortens the compared part.
    first = F.col("size") - F.ceil(F.col("size") * share - 1e-9) + 1
    heads = ranked.select("name", "size", F.posexplode(F.slice("pieces", F.lit(1), first.cast("int"))).alias("place", "piece"))
    a, b = heads.alias("a"), heads.alias("b")
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    needed = (F.col("a.size") + F.col("b.size")) * (share / (1 + share)) - 1e-9
    met = a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.name") < F.col("b.name")) & (most + F.least("a.place", "b.place") >= needed))
    pairs = met.select(F.col("a.name").alias("a"), F.col("b.name").alias("b")).distinct()
    both = F.size(F.array_intersect(_pieces("a"), _pieces("b")))
    either = F.size(F.array_union(_pieces("a"), _pieces("b")))
    return pairs.where(both >= either * share)


def merchant_groups(ledger: DataFrame, share: float = ALIKE) -> DataFrame:
    """One row for each merchant: a set of names connected by likeness, and what its charges add up to.

    Charges are summed by name and account first, so a merchant with very many
    charges is no large group.
    """
    named = ledger.select(spelled_name().alias("name"), "account_id", "amount").where("name <> ''")
    spend = named.groupBy("name", "account_id").agg(F.count("*").alias("charges"), F.sum("amount").alias("spend"))
    linked = connected_components(alike_names(spend.select("name").distinct(), share)).withColumnRenamed("node", "name")
    grouped = spend.join(linked, "name", "left").withColumn("component", F.coalesce("component", "name"))
    per_name = grouped.groupBy("component", "name").agg(F.sum("charges").alias("charges"), F.sum("spend").alias("spend"))
    accounts = grouped.groupBy("component").agg(F.count_distinct("account_id").alias("accounts"))
    merchants = per_name.groupBy("component").agg(
        F.min(F.struct((-F.col("charges")).alias("less"), F.col("name")))["name"].alias("merchant"),
        F.array_sort(F.collect_list("name")).alias("names"), F.sum("charges").alias("charges"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
    )
    return merchants.join(accounts, "component").select("merchant", "names", "accounts", "charges", "total_spend")
