"""Resumable staged pipeline that builds the model input from the input tables."""

import logging
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.operators.activity import summarise_activity
from clickrank.operators.bounded import create_local_df, repartition_by_row_count
from clickrank.operators.consolidate import require_one_row_per_key
from clickrank.operators.dataset import Dataset, scoring_vectors, training_vectors
from clickrank.operators.features import scoring_rows, training_rows
from clickrank.operators.manifest import Manifest, event_manifest, profile_manifest
from clickrank.operators.matrix import SparseMatrix, WideMatrix
from clickrank.operators.selection import candidate_features, select_k_best
from clickrank.operators.users import scoring_users, union_train_and_score
from clickrank.sources.filesystem import path_fingerprint
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables
from clickrank.sources.workspace import Workspace

TRAIN, SCORE, PREPARE = STAGES = ("features_train", "features_score", "prepare_dataset")
ACTIVITY = "activity"

_LOG_TABLES = ("session_log", "action_aliases")
_STAGE_INPUTS = {
    ACTIVITY: _LOG_TABLES,
    TRAIN: (*_LOG_TABLES, "train_users"),
    SCORE: (*_LOG_TABLES, "test_users"),
    PREPARE: (*_LOG_TABLES, "train_users", "test_users"),
}
_JOURNAL_SCHEMA = "stage string, run int, attempt string, inputs array<string>"

log = logging.getLogger(__name__)


class StagedPipeline:
    """Pipeline whose stages exchange data through stored tables and manifests in one workspace.

    A stage is recorded as finished in the journal after its output is written and validated. It is then
    skipped until one of its input tables changes. Both feature tables are built from the ``ACTIVITY``
    stage, so the event log is aggregated only once.
    """

    def __init__(self, tables: Tables, workspace: Workspace):
        self.tables = tables
        self.workspace = workspace
        self._journal = workspace.table("journal")

    def finished(self) -> dict[str, int]:
        """Map each finished, up-to-date stage to the number of the run that built it."""
        return {
            entry.stage: entry.run
            for entry in self._entries()
            if self._is_current(entry)
        }

    def run(self, stages: Sequence[str] = STAGES, stop_in: str | None = None) -> None:
        """Run ``ACTIVITY`` and then ``stages`` in order, skipping finished stages.

        If ``stop_in`` is set, stop after saving that stage's manifest but before writing its table, so that the
        feature names can be reviewed before the expensive write.
        """
        planners = {
            ACTIVITY: self._plan_activity,
            TRAIN: self._plan_training,
            SCORE: self._plan_scoring,
            PREPARE: self._plan_model_input,
        }
        finished = self.finished()
        run_no = max((entry.run for entry in self._entries()), default=0) + 1
        for stage in (ACTIVITY, *stages):
            if stage in finished:
                log.info("%s: kept from run %d", stage, finished[stage])
                continue
            input_fingerprints = self._input_marks(stage)
            df, manifest = planners[stage]()
            manifest.save(self._names(stage))
            if stage == stop_in:
                return
            stored_df = self.workspace.table(stage).replace(df)
            if stage == SCORE:
                require_one_row_per_key(stored_df, self.tables["test_users"], "id")
            log.info(
                "%s: %d rows, %d features", stage, stored_df.count(), len(manifest)
            )
            entry = (stage, run_no, self._latest_attempt(stage), input_fingerprints)
            self._journal.append(
                create_local_df(self.tables.spark, [entry], _JOURNAL_SCHEMA)
            )

    def rows(self, stage: str) -> DataFrame:
        return self.workspace.table(stage).read()

    def manifest(self, stage: str) -> Manifest:
        return Manifest.load(self._names(stage))

    def matrix(self, stage: str) -> WideMatrix:
        """Load the stored training or scoring feature table."""
        return WideMatrix.load(self.workspace, stage)

    def dataset(self) -> Dataset:
        """Load the stored model input."""
        df = self.rows(PREPARE)
        train = df.filter(col("side") == "train").drop("side")
        score = df.filter(col("side") == "score").select("id", "features")
        return Dataset(train, score, self.manifest(PREPARE).names)

    def activity(self) -> tuple[DataFrame, Manifest]:
        """Return all users' activity and its manifest, from storage if the stage is finished, else from the log."""
        return (
            (self.rows(ACTIVITY), self.manifest(ACTIVITY))
            if ACTIVITY in self.finished()
            else self._plan_activity()
        )

    def activity_to_join(self) -> tuple[DataFrame, Manifest]:
        """Return :meth:`activity` in bounded-size partitions keyed by user, for a join with all users."""
        if ACTIVITY in self.finished():
            return self._activity_by_user(), self.manifest(ACTIVITY)
        return self._plan_activity()

    def _names(self, stage: str) -> StoredTable:
        return self.workspace.table(f"{stage}_manifest")

    def _entries(self) -> list[Row]:
        """Return the journal entries, one per stage completion."""
        return self._journal.read().collect() if self._journal.exists() else []

    def _is_current(self, entry: Row) -> bool:
        """Return whether the entry matches the stage's latest attempt and current input fingerprints."""
        return entry.attempt == self._latest_attempt(
            entry.stage
        ) and entry.inputs == self._input_marks(entry.stage)

    def _latest_attempt(self, stage: str) -> str:
        return basename(self._names(stage).latest_folder())

    def _input_marks(self, stage: str) -> list[str]:
        return [
            path_fingerprint(self.tables.spark, self.tables.path(name))
            for name in _STAGE_INPUTS[stage]
        ]

    def _activity_by_user(self) -> DataFrame:
        """Repartition the stored activity by user, sized by the log's event count to bound each join task's sort."""
        activity = self.rows(ACTIVITY)
        return repartition_by_row_count(
            activity, ["user_id"], activity.agg(F.sum("events")).first()[0] or 0
        )

    def _plan_activity(self) -> tuple[DataFrame, Manifest]:
        activity = summarise_activity(
            self.tables["session_log"], self.tables["action_aliases"]
        )
        return activity.rows, event_manifest(activity.actions)

    def _plan_training(self) -> tuple[DataFrame, Manifest]:
        users = self.tables["train_users"]
        manifest = profile_manifest(users) + self.manifest(ACTIVITY)
        return (
            SparseMatrix(training_rows(users, self._activity_by_user()), manifest)
            .widen()
            .rows,
            manifest,
        )

    def _plan_scoring(self) -> tuple[DataFrame, Manifest]:
        users = self.tables["test_users"]
        manifest = profile_manifest(users) + self.manifest(ACTIVITY)
        df = scoring_rows(scoring_users(users), self._activity_by_user())
        return SparseMatrix(df, manifest).widen().rows, manifest

    def _plan_model_input(self) -> tuple[DataFrame, Manifest]:
        train = self.matrix(TRAIN)
        score = self.matrix(SCORE)
        candidates = candidate_features(train.manifest, score.manifest)
        selected = [result.feature for result in select_k_best(train, candidates)]
        for side, matrix in (("train", train), ("score", score)):
            counts = (
                matrix.rows.count(),
                len(matrix.manifest),
                len(candidates),
                len(selected),
            )
            log.info(
                "%s side: %d rows; %d features, %d of them candidates, %d selected",
                side,
                *counts,
            )
        return union_train_and_score(
            training_vectors(train, selected), scoring_vectors(score, selected)
        ), candidates.only(selected)
