"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' own columns or require quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "Score",
        "kept",
        "n_words",
        "fingerprint",
        "identity",
        "ids",
        "n_tokens",
        "label",
    ),
    *(
        "shard",
        "slot",
        "rank",
        "size",
        "number",
        "trusted",
        "start",
        "_salt",
        "_block",
        "a.b",
    ),
)

_SYLLABLES = "ka lo mi ren tu sha vel or é ñu bis da".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate text from synthetic words, with a few sentences per line."""
    rng, sentences = Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
            )
            for _ in range(length)
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def generate_spam(seed: int, n_words: int = 120) -> str:
    """Generate prose corrupted with one of three spam patterns."""
    corrupt_word = [
        lambda w: f"{w}###",
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
    ][seed % 3]
    lines = prose(seed, n_words).split("\n")
    return "\n".join(" ".join(map(corrupt_word, line.split())) for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "a b a b a b a\na b a b a b a\n\n\na b a b a b a\r\n",
    "It's 12.50 €, isn't it?!  We'll see...\n\n<|endoftext|> x   y\x1c\x85 z\x00",
    "ÀÉÎ İß 日本語のテキスト。 😀😀 #*$%&|<> ünï.",
    "x" * 3000,
    prose(1, 30_000),
    prose(2),
    prose(2),
]

# All edge-case texts, then a duplicate row, a duplicate id with different text, and two null ids.
EDGE_CASE_ROWS = [
    *((7 * index - 20, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    (2**62, prose(3)),
    (2**62, prose(3)),
    (2**62, prose(4)),
    (None, prose(5)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, adding ``source`` and optionally ``CLASHING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array([text and "web" for _, text in rows], pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns))


def labels(spark: SparkSession, labels_by_id: dict[int, int | None]) -> DataFrame:
    """Build a ``(doc_id, label)`` DataFrame."""
    columns = {"doc_id": list(labels_by_id), "label": list(labels_by_id.values())}
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.rows.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def unpacked(packed_ids: bytes) -> list[int]:
    """Unpack little-endian uint32 token ids into a list."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
