"""Secret scanning that classifies each candidate by how many owners and repositories share its value.

Patterns alone cannot distinguish a leaked key from a tutorial example, but corpus frequency can: an example appears
under many owners, a real credential under one. Candidates are hashed immediately, so no table or shuffle contains a
plaintext secret.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from cupel.llm.expressions import let, compute_spans, sanitize_text
from cupel.sources.scratch import keep

LIVE = "live"
EXAMPLE = "example"
SHARED = "shared"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost non-overlapping matches of `pattern`.

    The candidate is capture group `group`, which must extend to the end of the match. Candidates shorter than
    `min_length` are dropped, but their matches still consume the text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def candidates(self, text: Column) -> Column:
        """Return an array of (kind, match_start, start, end, value) structs, one per candidate in `text`."""

        def extract(group: int) -> Column:
            return regexp_extract_all(text, lit(self.pattern), group)

        def to_struct(match: Column, value: Column) -> Column:
            start = (match["end"] - length(value)).alias("start")
            end = match["end"].alias("end")
            match_start = match["start"].alias("match_start")
            return struct(
                lit(self.kind).alias("kind"),
                match_start,
                start,
                end,
                value.alias("value"),
            )

        def build_candidates(matches: Column) -> Column:
            return when(
                size(matches) > 0, zip_with(matches, extract(self.group), to_struct)
            ).otherwise(array())

        spans = let(
            compute_spans(split(text, self.pattern), extract(0)), build_candidates
        )
        return F.filter(
            spans, lambda span: span["end"] - span["start"] >= self.min_length
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Lower-precision patterns, only useful with owner counts: passwords in URLs, and long mixed-case strings with digits.
WIDE_DETECTORS = (
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]++",
    ),
)

# Substrings commonly found in placeholder values.
_PLACEHOLDER_WORDS = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|xxxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    *,
    repository_col: str = "repository",
    owner_col: str = "owner",
    id_col: str = "doc_id",
    text_col: str = "text",
    detectors: tuple[Detector, ...] = BASE_DETECTORS + WIDE_DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 3,
) -> DataFrame:
    """Scan each full text and return one row per candidate secret, classified by its frequency in the corpus.

    Returns the id, `kind`, `start` and `end` (code points, end exclusive), `value_sha256`, the value's `n_repositories`
    and `n_owners`, and the `verdict`:

    - example: appears under at least `example_owners` owners and in at least `example_repositories` repositories;
    - placeholder: does not qualify as an example, but looks like a plain word or a dummy value;
    - shared: looks real and has more than one owner;
    - live: looks real and has a single owner, in any number of repositories.

    `start` is the offset of the value. The last column, `match_start`, is the offset of the full match, which for an
    assignment begins at the name.

    Null and empty texts have no candidates. Repositories are keyed by owner and name, and null counts as a single
    unknown owner or name. Duplicate rows are reported again but do not increase a value's counts. Other columns are
    ignored, and empty input has no findings. Counts are computed in stages, each with partial aggregation before its
    shuffle, and adaptive query execution splits the skewed join on very common values.
    """
    text = sanitize_text(text_col)
    matches_df = docs.select(
        col(id_col).alias("id"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        inline(concat(*(detector.candidates(text) for detector in detectors))),
    )
    hashed_df = matches_df.withColumns(
        {
            "value_sha256": sha2("value", 256),
            "looks_real": _is_plausible_secret(col("value")),
        }
    )
    candidates_df = keep(hashed_df.drop("value")).rows

    counts_df = (
        candidates_df.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    verdict = (
        when(
            (col("n_owners") >= example_owners)
            & (col("n_repositories") >= example_repositories),
            EXAMPLE,
        )
        .when(~col("looks_real"), PLACEHOLDER)
        .when(col("n_owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    findings_df = candidates_df.join(keep(counts_df).rows, "value_sha256").withColumn(
        "verdict", verdict
    )
    return findings_df.select(
        col("id").alias(id_col),
        "kind",
        "start",
        "end",
        *counts_df.columns,
        "verdict",
        "match_start",
    )


def _is_plausible_secret(value: Column) -> Column:
    """Check that a value has enough distinct characters, a digit or non-initial capital, and no placeholder words."""
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike(r"[0-9]|.[A-Z]")
        & ~value.rlike(_PLACEHOLDER_WORDS)
    )
