"""Pseudonymize PII with format-preserving surrogates, keeping text natural and entity references consistent."""

import hashlib
import itertools
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from cupel.llm.entities import (
    ENTITY_TYPES,
    GIVEN_NAME,
    KeyedRandom,
    EntityType,
    build_mention_pattern,
    extract_names,
)
from cupel.llm.expressions import interleave, let, compute_spans
from cupel.llm.frames import working_name
from cupel.sources.scratch import Scratch, keep, scratch_space

_FORMAT_PRESERVING_ATTEMPTS = 6


def pseudonymize_pii(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """Replace the PII in each full text and add `entities`, the (kind, start, end) of each surrogate.

    Detects email, IP and street addresses; phone, card, bank account and national id numbers; and names that follow a
    title or start with a known given name. Surrogates preserve the mention's type, separators, case and script, and the
    gender of names. Across all of `docs`, each entity maps to one surrogate regardless of formatting, and distinct
    entities map to distinct surrogates. Given names are swapped with other given names; no other surrogate equals a
    detected value.

    Surrogates depend on `key` and the entity, and on the rest of the corpus only in case of a collision. Anyone with
    the key, or with the query plans, which contain its digest, can test guesses. Null, empty and PII-free texts are
    returned unchanged, with no entities. All rows are returned, including duplicates and rows with a null id.

    The texts are scanned once and written unredacted to the shared directory, which must be as private as the corpus.
    Only texts that contain a mention are then shuffled.
    """
    text = col(text_col)
    row_id, names, mentions, changes, gaps = map(
        working_name, ("row", "names", "mentions", "changes", "gaps")
    )
    with_names = docs.withColumns(
        {row_id: monotonically_increasing_id(), names: extract_names(text)}
    )
    scanned = keep(
        with_names.withColumn(
            mentions, regexp_extract_all(text, build_mention_pattern(col(names)), 0)
        )
    ).rows
    has_pii = coalesce(size(mentions) > 0, lit(False))

    with scratch_space(docs.sparkSession) as scratch:
        resolved = _resolve_mentions(
            scanned.select(row_id, posexplode(mentions).alias("place", "mention"))
        )
        surrogates = assign_surrogates(
            resolved.select("kind", "identity").distinct(), key, scratch
        )
        formatted = _dispatch_by_kind(
            lambda kind: kind.dress(col("mention"), col("surrogate"))
        ).alias("value")
        sorted_changes = sort_array(
            collect_list(struct("place", "kind", formatted))
        ).alias(changes)
        edits = keep(
            resolved.join(surrogates, ["kind", "identity"])
            .groupBy(row_id)
            .agg(sorted_changes)
        ).rows

    replacements = col(changes)["value"]
    entities = zip_with(
        col(changes)["kind"],
        compute_spans(col(gaps), replacements),
        lambda kind, span: struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        ),
    )
    edited = (
        scanned.filter(has_pii)
        .join(edits, row_id)
        .withColumn(gaps, split(text, build_mention_pattern(col(names))))
        .withColumns(
            {text_col: interleave(col(gaps), replacements), "entities": entities}
        )
        .drop(changes, gaps)
    )
    return (
        scanned.filter(~has_pii)
        .withColumn("entities", array())
        .unionByName(edited)
        .drop(row_id, names, mentions)
    )


def assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Add a `surrogate` to each distinct (kind, identity).

    A candidate is rejected if it matches a real identity, is already assigned, or is also proposed for an identity that
    sorts earlier. Rejected entities are retried. After a few attempts the format is considered exhausted, and each
    further attempt adds a character.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pending = scratch.save(entities).rows
    reserved = pending.filter(col("kind") != GIVEN_NAME).toDF("kind", "surrogate")
    assignments = []
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in itertools.count():
        candidates = pending.withColumn(
            "surrogate", _propose_surrogate(key_digest, attempt)
        )
        flagged = candidates.join(
            reserved.withColumn("taken", lit(True)), ["kind", "surrogate"], "left"
        )
        validated = flagged.withColumn("accepted", is_first & col("taken").isNull())
        result = scratch.save(validated, refused=count_if(~col("accepted")))
        assignments.append(
            result.rows.filter("accepted").select("kind", "identity", "surrogate")
        )
        if not result.measures["refused"]:
            return reduce(DataFrame.union, assignments)
        pending = result.rows.filter("NOT accepted").select("kind", "identity")
        reserved = reserved.union(assignments[-1].drop("identity"))


def _resolve_mentions(mentions: DataFrame) -> DataFrame:
    """Add the `kind` and `identity` of each `mention`."""
    mention = col("mention")
    kind_matches = (
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in ENTITY_TYPES[:-1]
    )
    classified = mentions.withColumn(
        "kind", coalesce(*kind_matches, lit(ENTITY_TYPES[-1].name))
    )
    return classified.withColumn(
        "identity", _dispatch_by_kind(lambda kind: kind.identity(mention))
    )


def _propose_surrogate(digest: str, attempt: int) -> Column:
    """Generate a candidate surrogate, seeded by an HMAC-style nested keyed hash of the entity."""
    inner_hash = sha2(
        concat_ws(":", lit(digest), lit(str(attempt)), "kind", "identity"), 256
    )
    extra_chars = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)

    def generate_surrogate(seed: Column) -> Column:
        return _dispatch_by_kind(
            lambda kind: kind.invent(
                col("identity"), KeyedRandom(digest, seed, extra_chars)
            )
        )

    return let(sha2(concat(lit(digest), inner_hash), 256), generate_surrogate)


def _dispatch_by_kind(build_expr: Callable[[EntityType], Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_TYPES)
    )
