"""Composite keys that identify documents in narrow tables, even with null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct, when, xxhash64

DOCUMENT_KEY_COLUMN = "document"


def document_key() -> Column:
    """Build a non-null key that is equal for the same id and text, and sorts by id with nulls last.

    The struct's fields are nullable to match the stored schema. Otherwise, a join with a stored key
    would cast this key and shuffle the texts a second time.
    """
    null_id_flag = when(isnull("doc_id"), True).alias("anonymous")
    text_hash = when(isnotnull("text"), xxhash64("text")).alias("version")
    return struct(null_id_flag, "doc_id", text_hash).alias(DOCUMENT_KEY_COLUMN)


def with_row_keys(documents: DataFrame) -> DataFrame:
    """Return each row's key, with its columns nested in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def get_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return the document key and `text`, deduplicated by key."""
    return documents.select(document_key(), "text").dropDuplicates(
        [DOCUMENT_KEY_COLUMN]
    )
