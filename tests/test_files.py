"""Tests for file storage and scratch tables, with JSON and CSV helpers based on the standard library."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from cineledger.session import run_concurrently
from cineledger.sources.files import Folder
from cineledger.workspace import materialize, new_scratch_path, scratch_space, tidy
from tests.support import rows, settings

EDGE_CASE_TEXTS = [
    'a "b", c',
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\",
    '\\"',
    "#hash",
    "\n  {",
    "😀 é",
    "x" * 40_000,
]
RECORDS = [
    {"id": n, "title": EDGE_CASE_TEXTS[n % 10], "genres": [{"id": 1}, {"id": 2}]}
    for n in range(60)
]
JSON_LAYOUTS = {
    "two spaces": json.dumps(RECORDS, indent=2),
    "four spaces": json.dumps(RECORDS, indent=4),
    "one line": json.dumps(RECORDS),
    "windows": "﻿" + json.dumps(RECORDS, indent=2).replace("\n", "\r\n") + "\r\n",
    "ragged": json.dumps(RECORDS).replace(' {"id": 2}', '\n  {"id": 2}'),
}


def read_csv_records(directory: Path, expected_header: list[str]) -> list[list[str]]:
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == expected_header
        records += data_rows
    return records


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_scratch_space_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "lasting")
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_space(spark):
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(4), "passing")
        )
        assert temp_df.count() == 4
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert retained_df.count() == 3


def test_tidy_removes_intermediate_tables_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())

    @tidy
    def filter_even_ids(df):
        return materialize(df, "passing").filter("id % 2 = 0")

    assert rows(filter_even_ids(spark.range(4))) == [(0,), (2,)]
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1


def test_unreachable_storage_raises_os_error(spark):
    with pytest.raises(OSError, match="unreachable"):
        Folder(spark, "unreachable://store").exists("anything")
