"""The Merkle manifest on made-up documents, against a tree built level by level."""

from hashlib import sha256

from pyspark.sql import functions as F

from chunkclust.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a tree, and for each leaf the hashes before and after it on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for j, i in enumerate(at):
            run = nodes[i - i % 3:i - i % 3 + 3]
            proofs[j].append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        at = [i // 3 for i in at]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def whole_tree(rows):
    trees = {}
    for doc_id, source, text in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [climb([leaf for *_, leaf in sorted(trees[s])]) for s in names]
    root, top = climb([b[0] for b in built])
    return sorted(((known and i or None, s, leaf, b[0], root, below + above) for s, b, above in zip(names, built, top)
                   for (known, i, leaf), below in zip(sorted(trees[s]), b[1])), key=str)


def proved(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", manifest.leaf("doc_id", "text"))
    found = manifest.manifest(df)
    assert found.where(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(manifest.fold(manifest.leaf(F.lit("other")), F.col("proof")) == F.col("root")).count() == 0
    return sorted(((*r[:5], [tuple(x) for x in r.proof]) for r in found.collect()), key=str)


def test_manifest_equals_whole_tree(spark):
    # Trees of one block, of an exact number of blocks, and of several exchange rounds with a short last subtree.
    block = manifest.FANOUT ** manifest.LEVELS
    sizes = {"é": 1, "a": 4, "B": 3 * block, "b": 10 * block + 5, None: 30}
    rows = [(i * 7 + 1, source, f"text {i}") for source, n in sizes.items() for i in range(n)]
    assert proved(spark, rows) == whole_tree(rows)


def test_odd_rows(spark):
    rows = [(None, "a", "x"), (None, "a", None), (5, "a", ""), (5, "a", ""), (5, "a", "other"), (6, "", "long " * 100_000), (7, None, "\n")]
    assert proved(spark, rows) == whole_tree(rows)


def test_single_document_is_its_own_root(spark):
    [(doc_id, _, leaf, subroot, root, proof)] = proved(spark, [(1, "a", "x")])
    assert leaf == subroot == root and proof == []


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.manifest(df).collect() == []
