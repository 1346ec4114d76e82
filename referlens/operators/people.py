"""Which referrals concern the same person.

A person turns up again under another phone, e-mail or referral code. Referrals
that share one of these values belong together, and so do those joined by a
chain of such referrals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from referlens.operators.components import connected_components

#: Kind of value: the column that holds it, and the column that counts it.
VALUES = {"phone": ("phone", "n_phones"), "email": ("email_referido", "n_emails"), "code": ("referral_code", "n_codes")}


def _comparable(column: str) -> Column:
    return F.nullif(F.lower(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def resolve_people(landed: DataFrame) -> DataFrame:
    """One row per referral with its person: the lowest referral id that it is linked to.

    ``n_referrals``, ``n_phones``, ``n_emails`` and ``n_codes`` count the
    person's different ones. Values compare without outer white space and in
    lower case; rows without a ``referral_id`` are left out. Each value links
    its referrals to the lowest of them, so one that very many referrals share
    gives as many links, not all pairs.
    """
    columns = [F.struct(F.lit(kind).alias("kind"), _comparable(column).alias("value"))
               for kind, (column, _) in VALUES.items()]
    referrals = landed.where("referral_id is not null")
    # The texts are shuffled once: finding repeats, the lowest referral of each value and its others all need this layout.
    held = referrals.select("referral_id", F.inline(F.array(*columns))).where("value is not null").repartition(
        "kind", "value").distinct()
    firsts = held.groupBy("kind", "value").agg(F.min("referral_id").alias("first"))
    held = held.join(firsts, ["kind", "value"]).select("kind", "first", "referral_id").checkpoint()
    links = held.select(F.col("first").alias("a"), F.col("referral_id").alias("b"))
    linked = connected_components(links).select(F.col("node").alias("referral_id"), F.col("component").alias("person_id"))
    people = referrals.select("referral_id").distinct().join(linked, "referral_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "referral_id")).checkpoint()

    sizes = people.groupBy("person_id").agg(F.count("*").alias("n_referrals"))
    values = held.where("first = referral_id").join(people, "referral_id").groupBy("person_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(name) for kind, (_, name) in VALUES.items()))
    counts = [name for _, name in VALUES.values()]
    return people.join(sizes, "person_id").join(values, "person_id", "left").select(
        "referral_id", "person_id", "n_referrals", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
