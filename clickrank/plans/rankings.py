"""Jobs that rank destinations without fitting a model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, xxhash64

from clickrank.concurrency import map_jobs
from clickrank.operators.bounded import collect_at_most
from clickrank.operators.ranking import (
    collect_predictions,
    constant_ranking,
    explode_predictions,
    rank_by_segment_frequency,
    rank_scores,
)
from clickrank.operators.users import labelled, scoring_users
from clickrank.sources.submissions import safe_name, timestamped, write_submission
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace

SEGMENT_COLUMNS = ("gender", "language")

# Limit the number of models, since each one is written to a separate submission.
MAX_MODELS = 10_000


def constant_baseline(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the same five destinations for every scoring user, and write them to ``result.csv``."""
    rankings = constant_ranking(Tables(spark, data_dir)["test_users"])
    write_submission(rankings, Workspace(spark, work_dir).root, "result.csv")
    return explode_predictions(rankings)


def segment_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's destinations by their frequency among labelled users of the same gender and language."""
    tables = Tables(spark, data_dir)
    rankings = rank_by_segment_frequency(
        labelled(tables["train_users"]),
        scoring_users(tables["test_users"]),
        SEGMENT_COLUMNS,
    )
    return explode_predictions(rankings).select(
        "id", "rank", "country", "prob", "peers"
    )


def export_top5_rankings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the class scores of external models to top-five rankings, and write one submission per model."""
    group_keys = ["model", "id"]
    workspace = Workspace(spark, work_dir)
    run_time = datetime.now()
    ranked = collect_predictions(
        rank_scores(Tables(spark, data_dir)["outside_scores"], group_keys), group_keys
    )
    # Partition by model so that each export reads only its own rows. Hash the name, as it may not be path-safe.
    rankings = workspace.table("top_lists").replace(
        ranked.withColumn("folder", xxhash64("model")), partitionBy="folder"
    )

    def export_submission(model: str) -> None:
        model_rankings = rankings.filter(
            (col("folder") == xxhash64(lit(model))) & (col("model") == model)
        )
        write_submission(
            model_rankings,
            workspace.root,
            timestamped(f"results_{safe_name(model)}.csv", run_time),
        )

    models = collect_at_most(rankings.select("model").distinct(), MAX_MODELS, "models")
    map_jobs(spark, export_submission, [row.model for row in models])
    return rankings.select(*group_keys, inline("guesses"))
