"""Near-duplicate documents by min-max hashing.

Every document becomes the set of its distinct word shingles.  Under each random
permutation both the smallest and the largest element are kept, so a signature of a given
length needs half the hash evaluations of plain min-hashing.  Bands of the signature
propose candidates; only pairs whose full sets reach the threshold are linked.

How groups of any size stay cheap without losing links:

1. Documents with equal sets collapse to one representative.
2. In every band bucket, each member is compared with the bucket's smallest id only.  The
   links found give provisional components; weaker likeness gives families of variants.
3. Inside a family, documents outside its main component are compared with all others block
   by block, so that variants just below the threshold do not multiply into rows of pairs.
4. Members of a bucket that lie in different families are compared with each other.

A pair at the threshold shares no band with a probability below 1 in 100,000.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import saved, unused

BANDS = 50
PERMUTATIONS_PER_BAND = 3
FAMILY_PERCENT = 40  # likeness to a bucket's smallest id that puts a document into its family
BLOCK_SHINGLES = 25_000  # shingles of a family that are compared at once
_SET_BYTES = 6  # bytes kept of each shingle hash when full sets are compared

_random = np.random.RandomState(20240613)
_FACTORS = (_random.randint(0, 2**31, BANDS * PERMUTATIONS_PER_BAND, dtype=np.int64) * 2 + 1).astype(np.uint32)
_OFFSETS = _random.randint(0, 2**32, BANDS * PERMUTATIONS_PER_BAND, dtype=np.int64).astype(np.uint32)
_BAND_FACTORS = (_random.randint(0, 2**62, 2 * PERMUTATIONS_PER_BAND, dtype=np.int64) * 2 + 1).astype(np.uint64)
_BAND_SALTS = _random.randint(0, 2**62, BANDS, dtype=np.int64).astype(np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    A-Z are lower-cased; words are runs of characters other than ASCII white space.  A
    text with fewer words is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(width, len(hashed))
    combined = np.full(len(hashed) - width + 1, width, np.uint64)
    for k in range(width):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + hashed[k:len(hashed) - width + 1 + k]
    return np.unique(_mix(combined))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the least and greatest value under each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    greatest = np.zeros(len(_FACTORS), np.uint32)
    for start in range(0, len(values), 4096):
        permuted = _FACTORS[:, None] * values[None, start:start + 4096] + _OFFSETS[:, None]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(greatest, permuted.max(axis=1), out=greatest)
    signature = np.stack([least, greatest], axis=1).reshape(BANDS, -1).astype(np.uint64)
    return _mix((signature * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALTS).view(np.int64)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_hashes(text, width)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             band_keys(shingles) if len(shingles) else None))
            yield pd.DataFrame({"id": batch["id"], "n": [r[0] for r in rows], "content": [r[1] for r in rows],
                                "bands": [r[2] for r in rows]})

    return docs.mapInPandas(sign, "id long, n long, content binary, bands array<long>")


def _packed_sets(docs: DataFrame, width: int) -> DataFrame:
    def pack(batches):
        for batch in batches:
            packed = [shingle_hashes(t, width).view(np.uint8).reshape(-1, 8)[:, 8 - _SET_BYTES:].tobytes()
                      for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": packed})

    return docs.mapInPandas(pack, "id long, shingles binary")


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _SET_BYTES, 8), np.uint8)
    wide[:, :_SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _SET_BYTES)
    return wide.view(np.uint64).ravel()


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the size of the intersection and of the union of their full sets."""

    def compare(batches):
        for batch in batches:
            shared, total = [], []
            for mine, other in zip(batch["left"], batch["right"]):
                both = np.concatenate([_unpack(mine), _unpack(other)])
                both.sort(kind="stable")
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "shared": shared, "total": total})

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(
        compare, "a long, b long, shared long, total long")


def _family_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each family, at least one for every two components that have any.

    ``placed`` has id, n, component and family.  Documents outside the family's largest
    component meet all of the family, a block of each at a time.
    """
    parts = placed.groupBy("family", "component").agg(F.count("*").alias("members"), F.sum("n").alias("n"))
    families = parts.groupBy("family").agg(F.max(F.struct("members", "component", "n")).alias("main"), F.sum("n").alias("all_n"),
                                           F.count("*").alias("parts")).where("parts > 1")
    block = lambda total: F.pmod(F.xxhash64("id"), F.ceil(total / BLOCK_SHINGLES)).alias("block")
    everyone = saved(placed.join(families, "family"), "families")
    outside = everyone.where(F.col("component") != F.col("main.component"))

    def blocks(rows: DataFrame, total, name: str) -> DataFrame:
        return (rows.select("id", "family", "component", block(total)).join(sets, "id").groupBy("family", F.col("block").alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("id", "component", "shingles")).alias(name)))

    outside_n = F.col("all_n") - F.col("main.n")
    mine = outside.select("family", block(outside_n).alias("mine_block")).distinct()
    theirs = everyone.select("family", block(F.col("all_n")).alias("theirs_block")).distinct()
    meetings = (mine.join(theirs, "family").join(blocks(outside, outside_n, "mine"), ["family", "mine_block"])
                .join(blocks(everyone, F.col("all_n"), "theirs"), ["family", "theirs_block"]).select("mine", "theirs"))

    def meet(batches):
        for batch in batches:
            found = []
            for mine, theirs in zip(batch["mine"], batch["theirs"]):
                others = [_unpack(t["shingles"]) for t in theirs]
                sizes = np.array([len(o) for o in others])
                joined, starts = np.concatenate(others), np.cumsum(sizes) - sizes
                for m in mine:
                    own = _unpack(m["shingles"])
                    own.sort()
                    hit = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                    shared = np.add.reduceat(hit.astype(np.int64), starts)
                    linked = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
                    by_component = {theirs[k]["component"]: theirs[k]["id"] for k in linked}
                    found += [(m["id"], other) for c, other in by_component.items() if c != m["component"]]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meetings.mapInPandas(meet, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is its least id.

    Alternates two rewirings of the edge list until it is stable: every node's larger
    neighbours, then its smaller ones, are attached to the least neighbour.  The number of
    edges never grows, and the rounds grow with the logarithm of the longest chain.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(least, "a")
        edges = saved(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _similar_size(n: str, other: str, percent: int) -> F.Column:
    return F.expr(f"100 * least({n}, {other}) >= {percent} * greatest({n}, {other})")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when 100 * |A and B| >= percent * |A or B| over their sets of
    ``width``-word shingles.  ``component_id`` is the least id reachable over links, and
    ``kept`` marks that document.  Null, empty and blank texts have no shingles and stand
    alone.  Rows without an id stand alone too: null component, kept.  Rows that share an
    id count as one document with several texts.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(_signatures(source, width), "signatures")
    filled = signed.where("n > 0 and id is not null")
    classes = saved(filled.groupBy("content").agg(F.min("id").alias("node")), "classes")
    nodes = (filled.join(classes, "content").where("id = node")
             .select("id", "n", F.explode("bands").alias("band")))
    shared = (nodes.groupBy("band").agg(F.min(F.struct("id", "n")).alias("first"), F.max("id").alias("last"))
              .where("first.id < last"))
    members = saved(nodes.join(shared.drop("last"), "band"), "members")
    sets = saved(_packed_sets(source.join(members.select("id").distinct(), "id"), width), "sets")

    first = (members.where("id <> first.id").where(_similar_size("n", "first.n", FAMILY_PERCENT))
             .select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct())
    compared = saved(_compared(first, sets), "compared")
    linked = lambda rows, least: rows.where(100 * F.col("shared") >= least * F.col("total")).select("a", "b")
    links = linked(compared, percent)
    families = connected_components(linked(compared, min(percent, FAMILY_PERCENT))).withColumnRenamed("component", "family")
    placed = saved(members.select("id", "n").distinct().join(connected_components(links), "id", "left").join(families, "id", "left")
                   .select("id", "n", F.coalesce("component", "id").alias("component"), F.coalesce("family", "id").alias("family")), "placed")
    in_families = _family_links(placed, sets, percent)

    in_bands = members.select("band", "id", "n").join(placed.select("id", "family"), "id")
    main = (in_bands.groupBy("band", "family").count().groupBy("band")
            .agg(F.max(F.struct("count", "family")).alias("most"), F.count("*").alias("parts"))
            .where("parts > 1").select("band", F.col("most.family").alias("main")))
    mixed = saved(in_bands.join(main, "band"), "mixed")
    outside = mixed.where("family <> main").select(
        "band", F.col("id").alias("id2"), F.col("n").alias("n2"), F.col("family").alias("family2"))
    rest = (outside.join(mixed, "band").where("family <> family2").where(_similar_size("n", "n2", percent))
            .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"))
    found = connected_components(links.union(in_families).union(linked(_compared(rest, sets), percent)))

    by_content = classes.join(found, F.col("node") == F.col("id"), "left").select(
        "content", F.coalesce("component", "node").alias("component"))
    out = signed.join(by_content, "content", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay.

    Rows without an id stay.  Of repeated rows of one id, all stay or all go.
    """
    found = near_duplicates(docs, id_col, text_col, width, percent)
    gone = unused(docs, "dropped_id")
    dropped = found.where("not kept").select(F.col(id_col).alias(gone)).distinct()
    return docs.join(dropped, docs[id_col] == F.col(gone), "left_anti")
