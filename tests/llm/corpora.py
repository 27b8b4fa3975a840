"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = "row kept score rejected predicted lang_pred label draw cut intervals pivot shard line place count"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi nu pe ra si to ve zu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS.split()})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns that must not affect any operator."""
    df = create_dataframe(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id LONG, text STRING",
    )
    return with_clashing_columns(df.repartition(3))


def create_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Create documents plus rows that must not affect results: duplicates, null text for an existing ID, and null IDs."""
    first_rows = list(texts.items())[:3]
    return documents(
        spark,
        [
            *texts.items(),
            *first_rows,
            (first_rows[0][0], None),
            *((None, text) for _, text in first_rows),
        ],
    )
