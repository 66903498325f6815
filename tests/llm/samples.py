"""Small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.definitions import load_definition
from parcelpace.operators.frames import create_summary_df
from parcelpace.storage.scratch import materialize

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id KEY key_ copy counts stratum level score fingerprint words label doc found ids n_tokens"
    " visit entry position stretch"
).split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate sentences of random words. Texts from different seeds share no phrases."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(3, 7) for _ in range(num_words))
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]
    return (
        " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))
        + "."
    )


LONG_TEXT = generate_text(70_000, "very long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, generate_text(40, "repeated")),
    (5, generate_text(40, "repeated")),
    (5, generate_text(40, "same id")),
    (None, generate_text(40, "no id")),
    (None, None),
    (-6, "ÉCOLE école K K İ ß 서울 漢字。😀 \x00\x1c é <|endoftext|> \\ &#60; $1"),
    (2**62, LONG_TEXT),
]


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to expose name collisions in operators, then materialize to multiple files."""
    return materialize(
        df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))).repartition(3)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return add_clashing_columns(
        create_summary_df(spark, padded_rows, "doc_id bigint, text string, lang string")
    )


def run_reference_sql(name: str, docs_df: DataFrame) -> list[tuple]:
    """Run the library's named reference SQL on ``docs_df`` in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return connection.execute(load_definition(name)).fetchall()
