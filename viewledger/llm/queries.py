"""Predefined corpus queries that take a SparkSession and an export directory and return a DataFrame.

Each query applies one operator with its standard parameters to a full table from the export.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from viewledger.llm import (
    bpe,
    chat,
    corpus,
    credentials,
    inner_product,
    language,
    lines,
    mixing,
    near_duplicates,
    repetition,
    token_records,
)
from viewledger.llm.corpus import is_held_out, read_table, get_tokenizer_path
from viewledger.session import create_scratch_folder


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    return repetition.evaluate_repetition(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its class of exact and near duplicates."""
    return near_duplicates.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as comma-separated `kind:start:end` entries.

    The per-kind counts and `base_sha256` cover only strong kinds, which are reported in any context.
    """
    strong_kinds = [detector.kind for detector in credentials.STRONG_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in fields])
        )
        return array_join(formatted, ",")

    return credentials.scan_credentials(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    samples = language.build_language_samples(documents.filter(~is_held_out()))
    return language.identify_languages(documents, samples).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and summarize each record."""
    path = create_scratch_folder(spark)
    token_records.write_token_records(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(corpus.WORD_TOKENIZER),
        corpus.END_OF_DOCUMENT,
        word_by_word=True,
    )
    records = token_records.read_token_records(spark, path)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix, with its source's target."""
    mixed = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), corpus.STANDARD_MIX
    )
    return mixed.withColumn("share", get("shares", 0)).select(
        "doc_id",
        "size",
        "share.source_size",
        "share.target",
        "taken",
        "share.source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", inner_product.quantize("embedding", 64).alias("vector")
    )
    return inner_product.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are contained in another conversation."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return lines.dedup_lines(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    vocabulary = bpe.Vocabulary.read(get_tokenizer_path(corpus.BYTE_VOCABULARY))
    ids_text = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_text, 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
