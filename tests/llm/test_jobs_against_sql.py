"""Tests comparing corpus jobs with their SQL equivalents on sample data and synthetic edge cases."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.llm import jobs, jobs_sql
from tests.comparing import assert_same_table
from tests.llm.made_up import EDGE_CASE_ROWS

SQL_BY_JOB = {
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.best_matches: jobs_sql.BEST_MATCHES,
    jobs.exact_copy_groups: jobs_sql.EXACT_DUPLICATE_GROUPS,
    jobs.near_copy_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
}
URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "x://org/",
        "http://example.org",
        "http://example.org?/es/",
        "http://a.org#/",
    ),
    *(
        "HTTP://Blog.EXAMPLE.org/es/x?y#z",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://É.com/de/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/19",
        "http://example.org/en/",
        "http://a.com:80/de/",
    ),
    *(
        "http://a.net/?to=http://b.com/de/",
        "http://.com/fr/\n",
        "http://com./de/",
        f"http://{'a.' * 5000}com/de/{'b/' * 5000}",
    ),
]
VECTORS = [
    [0.5, -0.001],
    [0.5, -0.001],
    [0.0, 0.0],
    None,
    [math.nan, 1.0],
    [None, 1.0],
    [-math.inf, 0.0],
    [-3.0, 7.0],
]
TEXTS = [text for _, text in EDGE_CASE_ROWS] + [
    "One",
    "one",
    "É",
    "é",
    "a b c d e",
    "A b c d e f",
    "a\x0bb c d e f g h",
]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {"doc_id": range(len(TEXTS)), "text": TEXTS},
        "pages": {
            "page_id": [*range(len(URLS))] * 2 + [None] * len(URLS),
            "url": URLS * 3,
        },
        "embeddings": {
            "vec_id": range(0, 600, 25),
            "embedding": pa.array(VECTORS * 3, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_data", "awkward_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        assert_same_table(
            job(spark, data_dir), pa.table(connection.sql(SQL_BY_JOB[job]))
        )


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.exact_copy_groups, jobs.shard_assignments]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, small_data, plan_of, job):
    plan = plan_of(job(spark, small_data))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.personal_data_report,
        jobs.secret_report,
        jobs.quality_scores,
        jobs.packed_pieces,
        jobs.piece_round_trip,
    ],
)
def test_per_document_jobs_prune_columns_and_avoid_shuffles(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count("ArrowEvalPython") <= 1
