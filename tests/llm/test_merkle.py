"""Test manifests and inclusion proofs against an in-memory reference Merkle tree."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import merkle
from fleetlake.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_rows_equal


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(hashes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in hashes], range(len(hashes))
    while len(hashes) > 1:
        groups = [hashes[start : start + 16] for start in range(0, len(hashes), 16)]
        for proof, (parent, slot) in zip(
            proofs, (divmod(position, 16) for position in positions), strict=True
        ):
            proof.append(
                (slot, "".join(groups[parent][:slot] + groups[parent][slot + 1 :]))
            )
        hashes, positions = [digest(*group) for group in groups], [
            position // 16 for position in positions
        ]
    return hashes[0], proofs


def reference_verification(rows: list[tuple], transform=lambda row: row) -> list[tuple]:
    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row[1]
        )
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, source_rows)))
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    expected = []
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(source_rows, proofs, strict=True):
            node_hash = transform(row) and leaf_of(transform(row))
            for slot, siblings in proof + subroot_proof:
                node_hash = node_hash and digest(
                    siblings[: 64 * slot], node_hash, siblings[64 * slot :]
                )
            steps = [
                {"slot": slot, "siblings": siblings}
                for slot, siblings in proof + subroot_proof
            ]
            expected.append(
                (
                    row[0],
                    leaf_of(row),
                    subroot,
                    root,
                    steps,
                    node_hash,
                    node_hash == root,
                )
            )
    return expected


def corpus(spark, rows):
    """Build a documents DataFrame from rows whose fields are in hashing order."""
    reordered = [
        (doc_id, text, lang, source, n_chars)
        for doc_id, source, lang, n_chars, text in rows
    ]
    return table(spark, reordered, SCHEMAS["documents"])


def test_proofs_detect_modified_and_missing_documents_for_any_tree_shape(
    spark, tmp_path, monkeypatch, join_strategy
):
    def tamper(row):
        return {0: None, 1: (*row[:4], "changed"), 2: (row[0], "moved", *row[2:])}.get(
            row[0] % 11, row
        )

    monkeypatch.setattr(merkle, "SLAB_LEAVES", 10)
    monkeypatch.setattr(merkle, "SLABS_PER_TASK", 7)
    source_sizes = {
        None: 17,
        "": 1,
        "hot": 530,
        "full": 256,
        "￿": 16,
        "😀": 2,
        **{f"s{n}": n % 3 + 1 for n in range(27)},
    }
    rng = random.Random(0)
    ids = iter(rng.sample(range(-(10**6), 10**6), 1000))
    rows = [
        (
            next(ids),
            source,
            rng.choice([None, "", "en"]),
            rng.choice([None, -1, 7]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for source, size in source_sizes.items()
        for _ in range(size)
    ]
    manifest = merkle.build_manifest(corpus(spark, rows), str(tmp_path / "manifest"))
    actual = merkle.verify_documents(
        manifest, corpus(spark, filter(None, map(tamper, rows)))
    )
    assert_rows_equal(actual, reference_verification(rows, tamper))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, None, None, "long " * 10**6)],
        [
            (1, "a", "en", 1, "x"),
            (1, "a", "en", 1, "x"),
            (1, "a", "en", 1, "y"),
            (None, "a", None, None, None),
        ],
    ],
    ids=["empty", "lone", "repeated"],
)
def test_edge_case_tables_verify_against_their_own_manifest(
    spark, tmp_path_factory, side_by_side, request, rows
):
    def check(rows):
        conflicting_columns = dict.fromkeys(
            ["hash", "node", "parent", "slot", "tree", "slab", "leaf_no"], F.lit("x")
        )
        docs = corpus(spark, rows).withColumns(conflicting_columns)
        manifest_path = str(tmp_path_factory.mktemp("odd") / "manifest")
        merkle.build_manifest(docs, manifest_path)
        actual = (
            merkle.verify_documents(spark.read.parquet(manifest_path), docs)
            .toArrow()
            .to_pylist()
        )
        assert sorted(str(tuple(row.values())) for row in actual) == sorted(
            map(str, rows and reference_verification(rows))
        )

    side_by_side(request, check)


def test_tree_build_ignores_session_cte_recursion_row_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", 10)
    docs = corpus(session, [(doc_id, "a", "en", 1, "x") for doc_id in range(300)])
    actual = merkle.verify_documents(
        merkle.build_manifest(docs, str(tmp_path / "manifest")), docs
    )
    assert [row.verified for row in actual.collect()] == [True] * 300


def test_detects_added_documents_and_rebuilt_manifest(spark, tmp_path):
    rows = [
        (doc_id, "a", "en", 1, "x") for doc_id in [*range(20), *[7] * 40, *[None] * 30]
    ]
    added = [
        (3, "a", "en", 1, "x"),
        (4, "a", "en", 1, "altered"),
        (99, None, None, None, None),
    ]
    tampered_docs = corpus(spark, rows + added)
    manifest = merkle.build_manifest(corpus(spark, rows), str(tmp_path / "manifest"))
    assert merkle.unlisted_documents(manifest, corpus(spark, rows)).isEmpty()
    expected = [
        (row[0], leaf_of(row), rows.count(row) + 1, rows.count(row)) for row in added
    ]
    assert_rows_equal(merkle.unlisted_documents(manifest, tampered_docs), expected)

    root = reference_verification(rows)[0][3]
    rebuilt = merkle.build_manifest(tampered_docs, str(tmp_path / "rebuilt"))
    assert_rows_equal(
        merkle.verify_documents(manifest, tampered_docs, root).select("verified"),
        [(True,)] * 90,
    )
    assert_rows_equal(
        merkle.verify_documents(rebuilt, tampered_docs, root).select("verified"),
        [(False,)] * 93,
    )
