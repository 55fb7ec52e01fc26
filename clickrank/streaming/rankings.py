"""Streaming rankings and NDCG, where a user's rows can span micro-batches and be redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickrank.functions.gains import discounted_gain
from clickrank.operators.bounded import broadcast_if_small
from clickrank.operators.metrics import judged_guesses, user_gains
from clickrank.operators.ranking import rank_scores
from clickrank.operators.users import true_labels
from clickrank.settings import TOP_K
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace, materialise
from clickrank.streaming.runner import run_foreach_batch, stream_table


def stream_top5_rankings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top five destinations per model and user from a stream of class scores."""
    workspace = Workspace(spark, work_dir)
    return maintain_rankings(
        stream_table(Tables(spark, data_dir), "outside_scores", workspace), workspace
    )


def stream_ndcg(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a running NDCG per submission from a stream of predictions."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    predictions = stream_table(tables, "submitted_guesses", workspace)
    return maintain_ndcg(predictions, true_labels(tables["train_users"]), workspace)


def maintain_rankings(
    scores: DataFrame, workspace: Workspace, k: int = TOP_K
) -> DataFrame:
    """Process all available scores in the stream and return the updated rankings.

    A country's score can only increase, so a country that drops out of the top ``k`` can only re-enter through a new
    row. The stored rankings are therefore the only state required.
    """
    table = workspace.table("running_rankings", key=["model", "id"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = materialise(rank_scores(batch_df, table.key, k))
        table.upsert(
            rank_scores(
                incoming.unionByName(_lookup_existing_rows(table, incoming)),
                table.key,
                k,
            )
        )

    run_foreach_batch(scores, process_batch, workspace, "running_rankings")
    return table.read()


def maintain_ndcg(
    predictions: DataFrame, labels: DataFrame, workspace: Workspace, k: int = TOP_K
) -> DataFrame:
    """Process all available predictions in the stream and return the NDCG per submission.

    Each user's best hit rank is kept as state. Every micro-batch logs the net change in user count at each rank, and
    NDCG is aggregated from that small log rather than from the per-user state.
    """
    hits = workspace.table("running_hits", key=["submission", "id"])
    rank_deltas = workspace.table("running_moves")
    scores = workspace.table("running_ndcg")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_labels = labels.join(
            broadcast_if_small(materialise(batch_df.select("id").distinct())),
            "id",
            "left_semi",
        )
        evaluated = judged_guesses(batch_df, batch_labels, ["submission"], k).dropna(
            subset="label"
        )
        incoming = materialise(
            user_gains(evaluated, ["submission"]).select(*hits.key, "hit_rank")
        )
        existing = materialise(_lookup_existing_rows(hits, incoming))
        merged = (
            incoming.unionByName(existing)
            .groupBy(*hits.key)
            .agg(F.min("hit_rank").alias("hit_rank"))
        )
        # Append the deltas before the upsert, and only once per batch: a batch replayed after the upsert would
        # produce all-zero deltas.
        if not rank_deltas.has_batch(batch_id):
            deltas = merged.withColumn("users", lit(1)).unionByName(
                existing.withColumn("users", lit(-1))
            )
            rank_deltas.append(
                deltas.groupBy("submission", "hit_rank").agg(
                    F.sum("users").alias("users")
                ),
                batch_id,
            )
        hits.upsert(merged)
        scores.replace(_ndcg_from_rank_deltas(rank_deltas.read()))

    run_foreach_batch(predictions, process_batch, workspace, "running_ndcg")
    return scores.read()


def _ndcg_from_rank_deltas(rank_deltas: DataFrame) -> DataFrame:
    users = col("users")
    hit_rank = col("hit_rank")
    by_rank = rank_deltas.groupBy("submission", "hit_rank").agg(
        F.sum(users).alias("users")
    )
    return by_rank.groupBy("submission").agg(
        F.sum(users).alias("users"),
        F.sum(when(hit_rank.isNotNull(), users).otherwise(0)).alias("hits"),
        (F.sum(users * discounted_gain(hit_rank)) / F.sum(users)).alias("ndcg"),
    )


def _lookup_existing_rows(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose keys appear in the materialised micro-batch ``incoming``."""
    if not table.exists():
        return incoming.limit(0)
    keys = broadcast_if_small(incoming.select(*table.key))
    return table.read(lambda df: df.join(keys, table.key, "left_semi"))
