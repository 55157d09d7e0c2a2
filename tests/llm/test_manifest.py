"""The Merkle manifest against trees built one node at a time."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mailplan.llm.manifest import FIELDS, fold, leaf_digest, merkle_manifest, siblings_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """(root, the siblings of each leaf, level by level)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for k, i in enumerate(at):
            proofs[k] += [x for j, x in enumerate(runs[i // 3]) if j != i % 3]
            at[k] = i // 3
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for r in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]))
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf))
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    subs = {k: tree([x[2] for x in sorted(groups[k])]) for k in keys}
    root, tops = tree([subs[k][0] for k in keys])
    return sorted((x[1] if x[0] else -1, x[2], subs[k][0], root, digest("".join(proof + top)))
                  for k, top in zip(keys, tops) for x, proof in zip(sorted(groups[k]), subs[k][1]))


def found(spark, rows, digits):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = merkle_manifest(docs, leaf_digest(*FIELDS), digits=digits)
    assert out.where(fold("leaf", "proof") != F.col("root")).isEmpty()
    assert out.where(fold(F.sha2("leaf", 256), "proof") == F.col("root")).isEmpty()
    rows = out.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", siblings_digest("proof")).collect()
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("digits", [1, 2])
def test_trees_of_many_sizes(spark, digits):
    # The last two columns bear names that the manifest uses itself.
    rows = [(i, f"s{size:02}", "en", i % 7, f"text {i}\n", "x", 1) for size in (1, 2, 3, 4, 9, 10, 28) for i in range(size)]
    assert found(spark, rows, digits) == expected(rows)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, None, None, None, None, None, None), (1, None, "en", 0, "", "x", 1), (2, "ü", None, 3, "ü\0é", "x", 1),
            (2, "ü", None, 3, "another", "x", 1), (3, "", "de", 9, "word " * 50_000, "x", 1), (3, "", "de", 9, "a", "x", 1),
            (4, "z", "de", 9, "same", "x", 1), (4, "z", "de", 9, "same", "x", 1)]
    assert found(spark, rows, 2) == expected(rows)


def test_an_empty_table(spark):
    assert found(spark, [], 2) == []
