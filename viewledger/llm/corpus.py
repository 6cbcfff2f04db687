"""Access to an export's corpus tables, and settings shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from viewledger.llm.mixing import MixConfig

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
STANDARD_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `conversations` table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the holdout split: one third of documents, chosen by id hash, never used to train."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)
