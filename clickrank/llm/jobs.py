"""Jobs that apply the corpus operators to entire tables.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. The jobs report digests instead of texts and token ids,
so that their results are small and can be compared between runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from clickrank.llm import pii_patterns, secret_scan
from clickrank.llm.exact_dedup import find_exact_duplicates
from clickrank.llm.near_dedup import find_near_duplicates
from clickrank.llm.packing import pack_documents, explode_pieces
from clickrank.llm.pii import find_pii
from clickrank.llm.quality import (
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from clickrank.llm.sentence_pieces import decode_pieces, encode_pieces
from clickrank.llm.sharding import MAX_SHARD_BYTES, assign_shards
from clickrank.llm.spans import base_spans, count_of_kind, format_spans
from clickrank.llm.superminhash import SimilarityConfig
from clickrank.llm.texts import resolve_tokenizer_path
from clickrank.llm.top_k import quantise_embeddings, top_inner_products
from clickrank.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df

PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Default URL policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and digest of each document's base PII matches, along with all detected spans."""
    return _span_report(
        find_pii(read_table(spark, data_dir, "documents")), pii_patterns.BASE_KINDS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and digest of each document's base secret matches, along with all detected spans."""
    return _span_report(
        secret_scan.find_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.BASE_KINDS,
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, rules)
    ).drop("url")


def best_matches(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_step``, excluding itself."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep (the largest in the group)."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group. The smallest id per group is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return each document's size and the number, depth and size of its shard."""
    return assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), max_bytes
    ).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's offsets in its document and training sequence, and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return piece_report(
        pack_documents(docs, resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir))
    ).drop("ids")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model_path), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, holding out 20% of the labels (selected by id hash) for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def piece_report(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ids and their CRC-32."""
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _span_report(scanned: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_matches = base_spans(col("spans"))
    return scanned.select(
        "doc_id",
        *(count_of_kind(base_matches, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
