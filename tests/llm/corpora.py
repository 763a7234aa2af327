"""Synthetic text generators, perturbations, and edge-case rows that every operator must handle."""

import random
import re
import string

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from cabcart.sqlfiles import load_sql
from tests.comparison import assert_same_rows

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ñe ös ét".split()
_STOPWORDS = "the of and to in a".split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row spans begin end count digest component hub item gram score length piece ids route draw a.b"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words, about a third of which are stopwords."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate random text with twelve words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(tokens: list[str], num_edits: int, seed: int) -> str:
    """Join the tokens, replacing ``num_edits`` of them at random with out-of-vocabulary words."""
    edit_positions = set(random.Random(seed).sample(range(len(tokens)), num_edits))
    return " ".join(
        f"x{seed}y{i}" if i in edit_positions else word for i, word in enumerate(tokens)
    )


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER_TABLE))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (5, prose(60_000, seed=5)),
    (6, "z" * 5_000),
    (
        7,
        "Ünïcode\u00a0 日本語 \U0001f600 nul\x00byte\u2003 <|endoftext|> it's  done.\r\n",
    ),
    (8, prose(40, seed=8)),
    (8, prose(40, seed=8)),
    (9, "an earlier text"),
    (9, "the greatest text of its id"),
    (9, None),
    (None, "a text without an id"),
    (-(2**63), "the lowest id"),
    (2**63 - 1, "the highest id"),
]
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
} | {9: "the greatest text of its id"}


def assert_matches_sql(
    actual: DataFrame, data_dir: str, name: str, **extra_tables: pyarrow.Table
) -> None:
    """Assert that ``actual`` matches the named SQL query, run by DuckDB on the corpus tables."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    for table, rows in extra_tables.items():
        connection.register(table, rows)
    expected = connection.sql(load_sql(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
