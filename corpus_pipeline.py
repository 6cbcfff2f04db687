"""Pipeline from raw documents to token IDs: language ID, deduplication, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the export directory. All stages
except the last preserve the document schema. Each result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from viewledger.llm import bpe, corpus, language, lines, mixing, near_duplicates
from viewledger.session import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, training on the labelled documents."""
    return language.filter_by_language_score(
        docs, language.build_language_samples(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become empty as a result."""
    deduped_df = lines.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the standard mix, emitting each one zero, one or two times."""
    return mixing.resample_documents(docs, corpus.STANDARD_MIX)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return `doc_id`, `ids`, `n_tokens` and the SHA-256 of the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(corpus.get_tokenizer_path(corpus.BYTE_VOCABULARY))
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "decoded_sha256": sha2(bpe.decode("ids", vocabulary), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("byte_bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table of an export.

    The first stage drops texts that are null or contain no letters, and drops every row if no
    document has a `lang`. The third stage removes duplicate rows. Null IDs and sources pass through,
    extra columns are ignored, and empty input produces empty output.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*checkpoints)
        checkpoints = [docs]
    return docs
