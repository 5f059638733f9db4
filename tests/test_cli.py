"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest
from cineledger.cli import main
from cineledger.sources.store import CatalogStore
from cineledger.sources.tables import read_table
from tests.builders import update
from tests.support import rows, settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner that points each space-separated directory option at a subdirectory of `tmp_path`."""

    def run_command(command: str, dir_options: str, *extra_args) -> int:
        return main(
            [
                command,
                *(f"--{option}={tmp_path / option}" for option in dir_options.split()),
                *map(str, extra_args),
            ]
        )

    return run_command


def test_import_loads_catalog_and_rejects_reimport(spark, tmp_path, data_root, run):
    assert [
        run("import", "store", "--data", data_root / "sf0.001") for _ in range(2)
    ] == [0, 1]
    source_df = read_table(spark, data_root / "sf0.001", "films")
    assert rows(CatalogStore(spark, tmp_path / "store").read("films")) == rows(
        source_df
    )


def test_named_query_prints_result(data_root, run, capsys):
    assert run("query", "", "top_languages", "--data", data_root / "sf0.001") == 0
    assert "original_language" in capsys.readouterr().out
