"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but the last
preserve their input columns, regardless of name, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clickrank.llm import jobs
from clickrank.llm.exact_dedup import drop_exact_duplicates
from clickrank.llm.near_dedup import drop_near_duplicates
from clickrank.llm.packing import pack_documents
from clickrank.llm.quality import keep_good
from clickrank.llm.secret_scan import redact_secrets
from clickrank.llm.texts import resolve_tokenizer_path
from clickrank.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    The prediction depends only on the text, so duplicate rows are kept or dropped together. Null text counts as empty.
    """
    return keep_good(docs, jobs.quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id.

    Null text counts as empty, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, linked by Jaccard similarity >= 0.8 on five-word shingles.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped; rows with null text or no secrets are unchanged.

    If present, ``n_chars`` is adjusted by the change in text length.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    length = coalesce(F.length("text"), lit(0))
    redacted = redact_secrets(docs.withColumn("n_chars", col("n_chars") - length))
    return redacted.withColumn("n_chars", col("n_chars") + length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences. Null or empty text contributes only the end-of-text token.

    Returns one row per piece, with its token ``ids``. To rebuild a sequence, order the pieces of its ``sequence_id``
    by ``offset``.
    """
    return jobs.piece_report(
        pack_documents(docs, resolve_tokenizer_path(jobs.PACKING_VOCABULARY))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet and read back for the next stage. Output goes to ``work_dir``, which
    defaults to a new directory under the shared work directory.
    """
    workspace = Workspace(spark, work_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs
