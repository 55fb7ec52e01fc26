"""Tests for the quality classifier. Low-quality examples are deliberately corrupted synthetic text."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from clickrank.llm import jobs
from clickrank.llm.quality import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [generate_text(seed, 30 + 7 * seed) for seed in range(40)]
LOW_QUALITY_TEXTS = [text.upper() for text in HIGH_QUALITY_TEXTS[:10]] + [
    text.replace(" ", "### ") for text in HIGH_QUALITY_TEXTS[10:20]
]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    )
    return fit_quality_model(
        docs, make_labels_df(spark, labels), pooling=0.4, shrinkage=0.6
    )


def test_scores_match_regularised_discriminant_analysis(model):
    class_features = [
        np.array([extract_text_features(text) for text in texts])
        for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)
    ]
    covs = [np.cov(features.T, bias=True) for features in class_features]
    pooled = (
        len(LOW_QUALITY_TEXTS) * covs[0] + len(HIGH_QUALITY_TEXTS) * covs[1]
    ) / len(LOW_QUALITY_TEXTS + HIGH_QUALITY_TEXTS)
    shrunk = [
        0.4 * (0.6 * cov + 0.4 * pooled)
        + 0.6 * np.diag(np.vstack(class_features).var(axis=0))
        for cov in covs
    ]
    for text in (
        generate_text(100, 50),
        generate_text(101, 50) + " ###" * 5,
        LOW_QUALITY_TEXTS[0],
        "",
    ):
        offsets = [
            extract_text_features(text) - features.mean(axis=0)
            for features in class_features
        ]
        bad_score, good_score = (
            np.log(len(features) + 1)
            - (np.linalg.slogdet(cov)[1] + offset @ np.linalg.solve(cov, offset)) / 2
            for features, cov, offset in zip(class_features, shrunk, offsets)
        )
        assert model.probability(text) == pytest.approx(
            1 / (1 + np.exp(bad_score - good_score)), rel=1e-6, abs=0
        )


def test_held_out_accuracy(spark, medium_data):
    scored = jobs.quality_scores(spark, medium_data).collect()
    labels = dict(
        jobs.read_table(spark, medium_data, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert len(scored) == jobs.read_table(spark, medium_data, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("quality")
    ).otherwise(col("quality"))
    jobs.read_table(spark, small_data, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_table(spark, small_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original = jobs.quality_model(spark, small_data)
    refit = jobs.quality_model(spark, str(tmp_path))
    assert np.allclose(original.bad.mean, refit.bad.mean) and np.allclose(
        original.good.whitener, refit.good.whitener
    )


def test_handles_edge_cases_and_empty_input(model, odd_docs, no_docs):
    scored = score_quality(odd_docs, model)
    assert scored.columns == odd_docs.columns
    assert [row.score for row in scored.collect()] == pytest.approx(
        [model.probability(text or "") for _, text in EDGE_CASE_ROWS]
    )
    assert score_quality(no_docs, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_training_data_yields_smoothed_prior(
    spark, odd_docs, labels, score
):
    assert fit_quality_model(odd_docs, make_labels_df(spark, labels)).probability(
        "any text"
    ) == pytest.approx(score)
