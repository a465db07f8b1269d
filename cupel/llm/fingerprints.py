"""Document fingerprints as Merkle trees over sections and paragraphs.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends after a blank paragraph or
after one in eight paragraphs, selected by hash. Text without blank lines therefore still has sections, and an insertion
does not shift other boundaries. Paragraph hashes are built from sentence hashes to locate edits in long paragraphs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from cupel.llm.expressions import let, total

# Sentence delimiters within a paragraph.
_SENTENCE_TERMINATORS = (". ", "! ", "? ", "。", "！", "？")
_HASH_LENGTH = 64
# One in eight hex digests sorts before this string.
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as nested structs.

    A tree is (hash, sections), a section (hash, paragraphs, first), a paragraph (hash, sentences) and a sentence (hash,
    length). Hashes are SHA-256 hex digests, and `first` is the number of paragraphs before the section. The text is not
    normalised, so root hashes are equal if and only if the texts are. Null is treated as an empty string.
    """

    def build_sentence(content: Column) -> Column:
        return struct(
            _node_hash("sentence", content).alias("hash"),
            length(content).alias("length"),
        )

    def build_paragraph(line: Column) -> Column:
        return _build_branch_node(
            "paragraph", "sentences", transform(_split_sentences(line), build_sentence)
        )

    paragraphs = transform(split(coalesce(text, lit("")), "\n"), build_paragraph)
    return _build_branch_node("document", "sections", let(paragraphs, _split_sections))


def with_fingerprint(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the Merkle `tree` and its root hash, `fingerprint`. Rows are processed independently, without a shuffle."""
    return docs.withColumn("tree", build_merkle_tree(col(text_col))).withColumn(
        "fingerprint", col("tree.hash")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Jaccard similarity of two trees' node sets, which is 1 only for identical texts.

    Sentences are weighted by character count. Internal nodes have weight 1, so ordering has a small effect.
    """

    def sum_weights(nodes: Column) -> Column:
        return total(
            transform(
                nodes, lambda node: substr(node, lit(_HASH_LENGTH + 1)).cast("long")
            )
        )

    def jaccard(left: Column, right: Column) -> Column:
        return sum_weights(array_intersect(left, right)) / sum_weights(
            array_union(left, right)
        )

    score = let(
        _weighted_nodes(tree),
        lambda left: let(_weighted_nodes(other), lambda right: jaccard(left, right)),
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(score)


def locate_edits(
    versions: DataFrame,
    *,
    old_col: str = "old",
    new_col: str = "new",
    id_col: str = "doc_id",
) -> DataFrame:
    """Diff the old and new trees of each document, returning the paragraphs that appear in only one of them.

    Returns the id, `change` (removed or added), the `section` and `paragraph` indices in the version containing the
    paragraph, and the indices of its differing `sentences`, all zero-based. Only differing subtrees are traversed:
    equal roots are pruned, as is any section or paragraph present in both trees, regardless of position. A null tree
    has no paragraphs. Rows with the same id, including null, are compared as one document.
    """
    hash_window = Window.partitionBy("id", "node.hash")
    is_unmatched = F.min("change").over(hash_window) == F.max("change").over(
        hash_window
    )

    def explode_children(nodes: DataFrame, level: str) -> DataFrame:
        child_expr = f"posexplode_outer(node.{level}s) AS ({level}, child)"
        exploded = (
            nodes.filter("differs")
            .selectExpr("* EXCEPT (node)", child_expr)
            .withColumnRenamed("child", "node")
        )
        return exploded.withColumn("differs", is_unmatched & col(level).isNotNull())

    trees = versions.select(
        col(id_col).alias("id"),
        col(old_col).alias("removed"),
        col(new_col).alias("added"),
    )
    compared = trees.withColumn("differs", expr("NOT removed.hash <=> added.hash"))
    roots = compared.unpivot(["id", "differs"], ["removed", "added"], "change", "node")
    sections = explode_children(roots, "section").withColumn("first", col("node.first"))
    return (
        explode_children(explode_children(sections, "paragraph"), "sentence")
        .groupBy(
            col("id").alias(id_col),
            "change",
            "section",
            expr("first + paragraph").alias("paragraph"),
        )
        .agg(expr("sort_array(collect_set(IF(differs, sentence, NULL))) AS sentences"))
    )


def _split_sentences(paragraph: Column) -> Column:
    """Split into sentences by inserting a line feed after each terminator, which is much faster than a regex."""
    for terminator in _SENTENCE_TERMINATORS:
        paragraph = replace(paragraph, lit(terminator), lit(f"{terminator}\n"))
    return array_remove(split(paragraph, "\n"), "")


def _split_sections(paragraphs: Column) -> Column:
    def is_section_end(pos: Column) -> Column:
        node = element_at(paragraphs, pos)
        return (
            (pos == size(paragraphs))
            | (size(node["sentences"]) == 0)
            | (node["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(start: Column, end: Column) -> Column:
        children = transform(
            sequence(start + 1, end), lambda pos: element_at(paragraphs, pos)
        )
        return _build_branch_node(
            "section", "paragraphs", children, start.alias("first")
        )

    def build_sections(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        )

    return let(
        F.filter(sequence(lit(1), size(paragraphs)), is_section_end), build_sections
    )


def _build_branch_node(
    level: str, name: str, children: Column, *extra_cols: Column
) -> Column:
    def build_node(nodes: Column) -> Column:
        return struct(
            _node_hash(level, array_join(nodes["hash"], "")).alias("hash"),
            nodes.alias(name),
            *extra_cols,
        )

    return let(children, build_node)


def _node_hash(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its level, so that nodes at different levels cannot collide."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _weighted_nodes(tree: Column) -> Column:
    """Encode each node as a hash + weight string, since Spark's set functions are linear only on atomic types."""
    paragraphs = flatten(tree["sections"]["paragraphs"])
    leaves = flatten(paragraphs["sentences"])
    branch_hashes = concat(
        paragraphs["hash"], tree["sections"]["hash"], array(tree["hash"])
    )
    return concat(
        transform(
            leaves, lambda leaf: concat(leaf["hash"], leaf["length"].cast("string"))
        ),
        transform(branch_hashes, lambda branch_hash: concat(branch_hash, lit("1"))),
    )
