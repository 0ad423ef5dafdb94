"""The Merkle manifest against a tree that is built in one piece."""

import hashlib

import pytest

from placement_analytics.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, subroot string, copy string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's neighbours from the bottom up."""
    proofs, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parts = range(0, len(leaves), 3)
        for part in parts:
            for i in range(part, min(part + 3, len(leaves))):
                for leaf in below[i]:
                    proofs[leaf] += leaves[part:i] + leaves[i + 1 : part + 3]
        below = [sum(below[p : p + 3], []) for p in parts]
        leaves = [digest(*leaves[p : p + 3]) for p in parts]
    return leaves[0], proofs


def plain_manifest(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    roots, found = [], {}
    for source in sources:
        own = sorted(r for r in rows if r[3] == source)
        leaves = [digest(*(field(r[c]) for c in (0, 3, 2, 4, 1))) for r in own]
        subroot, proofs = tree(leaves)
        roots.append(subroot)
        found[source] = list(zip((r[0] for r in own), leaves, proofs))
    root, upper = tree(roots)
    for subroot, above, source in zip(roots, upper, sources):
        for doc_id, leaf, proof in found[source]:
            yield doc_id, leaf, subroot, root, digest(*proof, *above)


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_equal_those_of_one_tree(spark, block_levels):
    sources = ["a"] * 23 + ["A", None, "ä", ""] + ["web"] * 10 + [None] * 3
    texts = [None, "", "line\nbreak", "día 1", "x" * 100_000]
    rows = [(n * 7 % 101, texts[n % 5], None if n % 4 else "es", source, n, "clash", None) for n, source in enumerate(sources)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = manifest.build(documents, block=3**block_levels)
    checked = manifest.verify(documents, kept).collect()
    assert sorted(tuple(r)[:5] for r in checked) == sorted(plain_manifest(rows))
    assert all(r.verified and r.folded_root == r.root for r in checked)


def test_changes_are_noticed(spark):
    rows = [(n, f"text {n}", "en", "web", n, None, None) for n in range(8)] + [(None, "no id", "en", None, 1, None, None), (3, "text 3", "en", "web", 3, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = manifest.build(documents)
    now = spark.createDataFrame([*rows[:5], (5, "text five", *rows[5][2:]), *rows[6:], (99, "new", "en", "web", 3, None, None)], SCHEMA)
    found = [(r.doc_id, r.verified, r.root is None) for r in manifest.verify(now, kept).collect()]
    # The repeated row is a leaf of its own and verified as well.
    ids = [0, 1, 2, 3, 3, 4, 6, 7, None]
    assert sorted(found, key=str) == sorted([(i, True, False) for i in ids] + [(5, False, False), (99, False, True)], key=str)


def test_no_documents_have_an_empty_manifest(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert manifest.build(nothing).isEmpty() and manifest.verify(nothing, manifest.build(nothing)).isEmpty()
