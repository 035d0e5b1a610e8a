"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.sources.literals import literal_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two\twords",
    "ÉCOLE école no break   📚 é",
    "nul\0byte and 12345",
    "1234 -- 5678",
    "\n\nblank lines around\n\n",
    "x" * 70_000,
    " ".join(f"w{i % 977}" for i in range(40_000)),
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "original",
    "key",
    "size",
    "position",
    "page",
    "site",
    "lines",
    "lost",
    "guess",
    "lot",
    "topic",
    "a.b c",
)


def corpus(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless ``doc_id`` is provided."""
    rows = [
        {"doc_id": index, "text": text}
        | {name: values[index] for name, values in columns.items()}
        for index, text in enumerate(texts)
    ]
    return literal_frame(spark, DOCUMENT_SCHEMA, rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*(f"`{name}`" for name in COLLIDING_COLUMNS)).distinct().collect()
    )
    assert actual == [tuple(f"my {name}" for name in COLLIDING_COLUMNS)]


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
