"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buyerscope.operators.bounded import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row rank place lines removed spans words score fingerprint length first position _key"
    " _slice dotted.name"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "one"),
    (904, "Straße ΣΟΦΟΣ 😀 é no break \x00 nul"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id with this text"),
    (906, "and that id with another text"),
    (None, "a row without an id"),
    (None, None),
    (-7, "a negative id"),
    (2**63 - 1, "the largest id"),
]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text[, lang[, source]]) rows plus ``CONFLICTING_COLUMNS``."""
    df = create_local_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df) for node in ("Python", "Pandas", "Arrow")
    )
