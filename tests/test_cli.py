"""Tests for the command-line interface."""

import pytest

from clickrank.cli import build_parser, main


@pytest.mark.parametrize(
    "arguments", [[], ["no_such_job", "data"], ["import_csv_files", "data"]]
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_writes_result_to_output_path(spark, awkward_data, tmp_path):
    main(
        [
            "stratified_folds",
            awkward_data,
            "--folds",
            "2",
            "--output",
            str(tmp_path / "folds"),
        ]
    )
    assert {
        row.fold for row in spark.read.parquet(str(tmp_path / "folds")).collect()
    } == {0, 1}
