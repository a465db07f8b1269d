"""Test Merkle roots against a reference implementation, plus tree similarity and edit detection."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from cupel.llm.__main__ import main
from cupel.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprint,
)
from cupel.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of


def plain_root(text: str | None) -> str:
    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sentences = re.findall(r"(?s)(?=.).*?(?:[.!?] |[。！？]|\Z)", paragraph)
        sections[-1] += (
            node := digest(
                "paragraph",
                "".join(digest("sentence", sentence) for sentence in sentences),
            )
        )
        if not paragraph or node[0] in "01":
            sections.append("")
    return digest(
        "document", "".join(digest("section", nodes) for nodes in sections if nodes)
    )


def make_version_pairs(spark, *pairs):
    texts = create_small_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, old string, new string",
    )
    return texts.withColumns(
        {name: build_merkle_tree(col(name)) for name in ("old", "new")}
    )


def test_roots_match_reference_and_are_equal_only_for_equal_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "a\nb",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "A\nb",
        ". a.b!! 。c\r",
        prose(1, 900),
    ]
    fingerprinted = with_fingerprint(
        with_conflicting_columns(documents(spark, texts)).coalesce(1)
    )
    roots = [root for (root,) in rows_of(fingerprinted, "fingerprint")]
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len({text or "" for text in texts})
    assert "Python" not in get_physical_plan(
        fingerprinted
    ) and "Exchange" not in get_physical_plan(fingerprinted)


def test_similarity_weights_shared_paragraphs_by_length(spark):
    pairs = make_version_pairs(
        spark,
        (None, ""),
        ("same", "same"),
        ("one", "two"),
        ("x" * 94 + "\n\nab", "x" * 94 + "\n\ncd"),
    )
    both_empty, identical, unrelated, edited = rows_of(
        pairs.select(tree_similarity(col("old"), col("new")))
    )
    assert (both_empty, identical, unrelated) == ((1.0,), (1.0,), (0.0,))
    assert edited == (pytest.approx(97 / 107, abs=0.002),)


def test_locates_edits_in_long_text(spark):
    lines = LONG_TEXT.split("\n")
    edited = "\n".join(
        [*lines[:10], "inserted", *lines[10:3000], "rewritten", *lines[3001:]]
    )
    short_pairs = [
        ("a\nb", "a\nb"),
        ("a\n\nb", "b\n\na"),
        (None, "a"),
        ("One. Two. Three.", "One. Too. Three."),
    ]
    pairs = with_conflicting_columns(
        make_version_pairs(spark, (LONG_TEXT, edited), *short_pairs)
    )
    assert sorted(
        rows_of(
            locate_edits(pairs.union(pairs)),
            "doc_id",
            "change",
            "paragraph",
            "sentences",
        )
    ) == [
        (0, "added", 10, [0]),
        (0, "added", 3001, [0]),
        (0, "removed", 3000, [0]),
        (3, "added", 0, [0]),
        (3, "removed", 0, []),
        (4, "added", 0, [1]),
        (4, "removed", 0, [1]),
    ]


def test_cli_writes_merkle_tree_for_each_document(spark, tmp_path):
    documents(spark, ["One. Two.", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["merkle_trees", "--corpus", str(tmp_path), "--output", str(tmp_path / "trees")]
    )
    stored = rows_of(
        spark.read.parquet(str(tmp_path / "trees")), "doc_id", "fingerprint"
    )
    assert sorted(stored) == [(0, plain_root("One. Two.")), (1, plain_root(""))]


def test_empty_input_returns_no_rows(spark):
    assert (
        with_fingerprint(documents(spark, [])).collect()
        == locate_edits(make_version_pairs(spark)).collect()
        == []
    )
