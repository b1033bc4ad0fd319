"""The manifest against trees built plainly in Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rectiflow.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and each leaf's siblings: (left, right) a level."""
    proofs, level, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        parents, owners = [], []
        for start in range(0, len(level), fanout):
            run = level[start:start + fanout]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    proofs[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            parents.append(sha("".join(run)))
            owners.append([i for own in members[start:start + fanout] for i in own])
        level, members = parents, owners
    return level[0], proofs


def plain_manifest(leaves, fanout=16):
    """(group, order, leaf) rows to their (subroot, root, proof)."""
    groups = {}
    for row in sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [tree([leaf for *_, leaf in rows], fanout) for rows in groups.values()]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return [(*row, subroot, root, proof + top) for rows, (subroot, proofs), top in zip(groups.values(), trees, above)
            for row, proof in zip(rows, proofs)]


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_matches_plain_trees(spark, fanout):
    rows = [("hot", i, sha(f"h{i}")) for i in range(300)] + [(f"s{i}", i, sha(f"s{i}")) for i in range(40)]
    rows += [(None, None, sha("n")), (None, 3, sha("m")), ("", 5, sha("e")), ("é", 1, sha("x")), ("é", 1, sha("x")), ("z", 7, sha("z"))]
    rows += [("seventeen", i, sha(f"t{i}")) for i in range(17)]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "tree STRING, place LONG, digest STRING, root STRING").repartition(5)
    found = merkle.manifest(df, "tree", "place", "digest", fanout).collect()
    got = [(*tuple(r.row)[:3], r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found]
    assert sorted(map(str, got)) == sorted(map(str, plain_manifest(rows, fanout)))
    proven = merkle.manifest(df, "tree", "place", "digest", fanout)
    assert proven.where(merkle.fold(F.col("row.digest"), F.col("proof")) != F.col("root")).count() == 0


def test_empty_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], "a STRING, b LONG, c STRING"), "a", "b", "c").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_document_manifest(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = queries.read(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()

    def leaf(*fields):
        return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = {}
    for d in docs:
        hit = d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 5 == 0
        changed[d.doc_id, leaf(*d)] = leaf(*d[:4], d.text and d.text.translate(lower)) if hit else leaf(*d)
    expected = []
    for _, doc_id, own, subroot, root, proof in plain_manifest([(d.source, d.doc_id, leaf(*d)) for d in docs]):
        folded = changed[doc_id, own]
        for left, right in proof:
            folded = sha(left + folded + right)
        expected.append((doc_id, own, subroot, root, sha("".join(a + b for a, b in proof)), folded, folded == root))
    found = [tuple(r) for r in queries.document_manifest(spark, folder).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
