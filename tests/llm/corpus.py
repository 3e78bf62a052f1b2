"""Small test corpora. All words, including the toxic ones, are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña zé".split()
TOXIC_STEMS = ("grolx", "zzarq", "blyxt")

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "node",
    "score",
    "size",
    "copies",
    "places",
    "kept",
    "draw",
    "count",
    "a.b",
    "`c`",
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(random.Random(seed), count))


def rude_prose(seed: int, count: int = 60) -> str:
    """Generate text ending in three toxic stems with random suffixes."""
    rng = random.Random(-seed)
    return " ".join(
        [
            prose(seed, count),
            *(rng.choice(TOXIC_STEMS) + suffix for suffix in words(rng, 3)),
        ]
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


LONG_TEXT = prose(77, 120_000)

# Covers null and duplicate ids, duplicate rows, and null, empty, blank, very short and very long texts.
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "One", "b"),
    (5, prose(5), "b"),
    (5, prose(5), "b"),
    (5, prose(6), "c"),
    (None, prose(5), None),
    (None, "😀 É\x0bx\0y z", "c"),
    (None, None, None),
    (6, LONG_TEXT, "c"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with a single source and sequential ids starting at 0."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def make_large_documents() -> list[tuple]:
    """Build 60 unrelated documents with ids from 1,000, holding 6 MB of random hex that shuffles cannot compress."""
    return [
        (doc_id, random.Random(doc_id).randbytes(50_000).hex(), "a")
        for doc_id in range(1000, 1060)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMN_NAMES` as map columns, which Spark can neither hash nor compare."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def tokenize_ascii(text: str | None) -> list[bytes]:
    return re.findall(rb"\S+", (text or "").encode().lower())


def get_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
