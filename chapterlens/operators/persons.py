"""Which accounts and devices belong to one person.

An account and a device seen on one line are linked, and links chain.  The links
are rewired in steps, first to the least neighbour of all neighbours, then to the
least of the lesser ones, until every identifier points at the least one of its
person.  The number of steps grows with the logarithm of the longest chain.
Each step is stored in the shared folder, which keeps plans short and lets a job
go on after it has lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chapterlens.workspace import materialize

NO_ACCOUNT = ("", "-1", "0")


def identifiers(fields: DataFrame) -> DataFrame:
    """Distinct ``(account, device)`` of the read log; either may be null."""
    def named(kind: str, key: str, missing: tuple[str, ...]) -> Column:
        return F.when(~F.col(key).isin(*missing), F.concat(F.lit(f"{kind}:"), F.col(key)))

    return fields.select(
        named("account", "uid", NO_ACCOUNT).alias("account"), named("device", "appudid", ("",)).alias("device")
    ).distinct()


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link each greater neighbour of an identifier to the least of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("least").alias("id"), F.col("id").alias("least")))
    targets = both.groupBy("id").agg(F.min("least").alias("found")).select("id", F.least("id", "found").alias("target"))
    greater = both.where(F.col("least") > F.col("id"))
    return greater.join(targets, "id").select(F.col("least").alias("id"), F.col("target").alias("least")).distinct()


def _to_least_lesser(links: DataFrame) -> DataFrame:
    """Link an identifier and its lesser neighbours to the least of them."""
    targets = links.groupBy("id").agg(F.min("least").alias("target"))
    others = links.join(targets, "id").where(F.col("least") != F.col("target"))
    return targets.select("id", F.col("target").alias("least")).unionByName(
        others.select(F.col("least").alias("id"), F.col("target").alias("least"))
    ).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and a digest of them, the same for the same set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "least")), F.sum(F.hash("id", "least"))).first())


def link_readers(fields: DataFrame) -> DataFrame:
    """``id``, ``person_id`` (the least id of the person) and ``ids`` for each account and device."""
    seen = materialize(identifiers(fields), "identifiers")
    links = seen.where(F.col("account").isNotNull() & F.col("device").isNotNull()).select(
        F.col("device").alias("id"), F.col("account").alias("least")  # 'account:' sorts before 'device:'
    )
    before, now = None, _state(links)
    while now != before:
        links = materialize(_to_least_lesser(_to_least_neighbour(links)), "links")
        before, now = now, _state(links)
    everyone = seen.select(F.explode(F.array("account", "device")).alias("id")).where(F.col("id").isNotNull()).distinct()
    persons = everyone.join(links, "id", "left").select("id", F.coalesce("least", "id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id").select("id", "person_id", "ids")
