"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickrank.settings import CATEGORICAL_COLUMNS, LABEL_COLUMN

EVENT_TYPES = {"user_id": "string", "action": "string", "secs_elapsed": "double"}
USER_TYPES = {
    "id": "string",
    "date_account_created": "string",
    "timestamp_first_active": "long",
    "age": "double",
    "signup_flow": "long",
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
}
_LINE_TYPES = {"file_name": "string", "line_no": "long", "line": "string"}

COLUMN_TYPES = {
    "session_log": {"seq": "long", **EVENT_TYPES, "batch_no": "integer"},
    "train_users": {**USER_TYPES, LABEL_COLUMN: "string", "seq": "long"},
    "test_users": USER_TYPES,
    "action_aliases": {"action": "string", "canonical": "string"},
    "session_files": _LINE_TYPES,
    "user_files": _LINE_TYPES,
    "outside_scores": {
        "id": "string",
        "model": "string",
        "country": "string",
        "prob": "double",
    },
    "submitted_guesses": {
        "id": "string",
        "submission": "string",
        "rank": "integer",
        "country": "string",
    },
}


def get_table_schema(table: str) -> StructType:
    schema = StructType()
    for name, type_name in COLUMN_TYPES[table].items():
        schema.add(name, type_name)
    return schema


@dataclass(frozen=True)
class Tables:
    """Input tables in one folder, each stored as ``<name>.parquet`` (a single file or a folder of files)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_table_schema(name)).parquet(self.path(name))

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table with only its declared columns. The table must not already exist."""
        df.to(get_table_schema(name)).write.parquet(self.path(name))
