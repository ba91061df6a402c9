"""Devices that belong to one person, found by the users who signed in on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``): the least node that it reaches.

    Each round hangs every node's larger neighbours, then its smaller ones, on its least
    neighbour.  Links never multiply, and a chain shrinks by a constant factor each round.
    Rounds are stored, so a lost executor repeats one round at most.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        smaller = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.union(least.select("a", "low")).distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def device_people(logs: DataFrame) -> DataFrame:
    """One row per device: ``mid, person_id, devices, users``.

    A device and a user are linked when one message names both; links chain.  ``person_id`` is
    the least device of the person; ``devices`` and ``users`` count the person's.  A null or
    empty user links nothing, so a device without users is a person of its own.
    """
    seen = materialize(logs.select(F.col("common.mid").alias("mid"), F.nullif(F.col("common.uid"), F.lit("")).alias("uid"))
                       .where("mid is not null").distinct(), "device-users")
    # A user's devices all hang on the least of them: one link each, however many there are.
    users = materialize(seen.where("uid is not null").groupBy("uid").agg(F.min("mid").alias("first_mid")), "users")
    roots = materialize(connected(seen.join(users, "uid").select(F.col("mid").alias("a"), F.col("first_mid").alias("b"))), "people")
    devices = seen.select("mid").distinct().join(roots, F.col("mid") == F.col("node"), "left").select(
        "mid", F.coalesce("root", "mid").alias("person_id"))
    owners = users.join(roots, F.col("first_mid") == F.col("node"), "left").select(F.coalesce("root", "first_mid").alias("person_id"))
    sizes = (devices.select("person_id", F.lit(1).alias("device"), F.lit(0).alias("user"))
             .union(owners.select("person_id", F.lit(0), F.lit(1)))
             .groupBy("person_id").agg(F.sum("device").alias("devices"), F.sum("user").alias("users")))
    return devices.join(sizes, "person_id").select("mid", "person_id", "devices", "users")
