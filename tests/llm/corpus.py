"""Helpers for building small document DataFrames. All text built by the tests is synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairfunnel.plans.frames import literal_frame

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "doc version size group shard lines dropped hash batch hits more n_words n_hit kept score label threshold "
    "is_copy n_rows block counts coded host n_groups segment place pieces"
).split()
_CLASHING_COUNT_COLUMNS = (
    "count phrase rank part term wave queue ids lane start length draw".split()
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_clashing_columns(literal_frame(spark, rows, "doc_id long, text string"))


def assert_same_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert all(
        list(row) == CLASHING_COLUMNS
        for row in result.select(CLASHING_COLUMNS).collect()
    )


def random_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n_words)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def make_sourced_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows, with extra columns to expose name collisions."""
    df = literal_frame(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return with_clashing_columns(df).withColumns(
        {name: lit(name) for name in _CLASHING_COUNT_COLUMNS}
    )
