"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import create_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne su ri vo".split(),
    "bb": "sch ung ber ein keit zu pf ö".split(),
    "cc": "да не ко ли мир сто ра ж".split(),
}


def words(count: int, seed: int, language: str = "aa") -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(count: int, seed: int, language: str = "aa") -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(count, seed, language))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect rows ordered by ``doc_id``, as scalars for one column or tuples for several."""
    rows = df.orderBy("doc_id", *columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
