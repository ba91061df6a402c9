"""The Merkle manifest against a direct computation.  All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickledger.llm import merkle


def digest(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def tree(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way_up(levels, at):
    for hashes in levels[:-1]:
        first = at // 16 * 16
        yield hashes[first:at], hashes[at + 1:first + 16]
        at //= 16


def expected(rows):
    """From (id, group, leaf, claimed)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in members]) for members in groups.values()]
    last = tree([t[-1][0] for t in trees])
    for k, (members, levels) in enumerate(zip(groups.values(), trees)):
        for at, (name, group, leaf, folded) in enumerate(members):
            siblings = [*way_up(levels, at), *way_up(last, k)]
            for left, right in siblings:
                folded = digest(*left, folded, *right)
            proof = digest(*[h for left, right in siblings for h in left + right])
            yield name, group, leaf, levels[-1][0], last[-1][0], proof, folded, folded == last[-1][0]


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1, 300], [1] * 18 + [5, 257]])
def test_proofs_equal_a_direct_computation(spark, sizes):
    rows = [(i, None if g == 0 else f"s{g}é", digest(str(i), str(g)), digest(str(i), str(g), "x" * (i % 5 == 0)))
            for g, size in enumerate(sizes) for i in range(size)]
    rows += [(None, "s1é", digest("none"), digest("none"))] if len(sizes) > 1 else []
    leaves = spark.createDataFrame(rows, "id long, of string, leaf string, claimed string").repartition(5)
    found = merkle.prove(leaves, "of", ["id"])
    assert found.columns == ["id", "of", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))


def test_row_hash_tells_null_from_text_and_where_values_end(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "-", ""), (11, "", "")], "a long, b string, c string")
    found = [r[0] for r in rows.select(merkle.row_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:12:é-"), digest("1:11:-0:"), digest("2:110:0:")]


def test_no_rows_and_repeated_rows(spark):
    leaves = spark.createDataFrame([(1, "s", "aa", "aa")] * 20, "id long, of string, leaf string, claimed string")
    assert merkle.prove(leaves.limit(0), "of", ["id"]).count() == 0
    assert merkle.prove(leaves, "of", ["id"]).where("verified").count() == 20
