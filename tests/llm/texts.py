"""Helpers for building small document DataFrames. All test texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "band before copies count data depth digest digit draw end first fingerprint group held hub key"
    " kept length n_tokens node payload quality rank rest row size slice start target value words"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("in the way") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a repartitioned DataFrame with conflicting columns from (id, text[, lang[, source]])."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        make_df(spark, padded_rows, DOCUMENTS_SCHEMA)
    ).repartition(3)
