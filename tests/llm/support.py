"""Small synthetic text corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.session import create_small_df

SYLLABLES = {
    "en": "th e an d ing er wh ou st ly".split(),
    "de": "sch ein ung ü ß ge keit ich zu pf".split(),
    "ru": "ст но ка пр ов ы ен ть ра ж".split(),
}
LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(40)) for line in range(5000)
)
EDGE_CASE_TEXTS = (None, "", " \t\n", "12 34", "x", "😀 é 漢字\x00", LONG_TEXT)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id count block digest row score lang_pred entities kind word rate copies document tree length a.b".split()


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [". ", ".\n"]) for word in random_words
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    langs: Sequence[str | None] = ("en",),
) -> DataFrame:
    """Create a DataFrame of documents with IDs starting at 0, cycling through `langs` in order."""
    rows = [
        (n, text, langs[n % len(langs)], f"src{n % 3}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    return create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def brute_force_components(count: int, has_edge) -> list[tuple[int, int, int, bool]]:
    """Return (node, degree, root, is_root) for `count` nodes. The root is a connected component's smallest node."""
    neighbors = [
        {other for other in range(count) if other != node and has_edge(node, other)}
        for node in range(count)
    ]
    roots: dict[int, int] = {}
    for start in range(count):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbors[node]
    return [
        (node, len(neighbors[node]), roots[node], roots[node] == node)
        for node in range(count)
    ]
