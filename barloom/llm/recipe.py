"""Production parameters shared by the predefined corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

# (action, pattern) pairs, where a pattern is a domain followed by a path prefix.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 24
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer file used for packing. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")
