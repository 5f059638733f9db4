"""Tests for JDBC reads and writes, using a database embedded in the Spark process."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from cineledger.operators.catalog import films_view
from cineledger.sources.database import Database, embedded_database
from tests import builders
from tests.builders import stored_film
from tests.support import collect_as_dict, rows, settings


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_merge_rolls_back_films_when_genre_links_fail(spark, database):
    database.create_tables()
    films_df, _, duplicate_links_df = builders.catalog(
        spark, [stored_film(1)], [(10, 1), (10, 1)]
    )
    with pytest.raises(Py4JJavaError):
        database.merge({"films": films_df, "film_genres": duplicate_links_df})
    assert rows(database.read("films")) == []


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(*args, **kwargs):
        monkeypatch.undo()
        original_jdbc(*args, **kwargs)
        original_jdbc(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.create_tables()
    database.merge({"genres": builders.genres(spark)})
    assert (
        collect_as_dict(database.read("genres"), "genre_id", "name")
        == builders.GENRE_NAMES
    )


def test_reads_connection_settings_from_session_config(spark, database):
    assert Database.from_settings(spark) is None
    with settings(
        spark,
        {
            "spark.cineledger.jdbc.url": database.url,
            "spark.cineledger.jdbc.connections": "3",
        },
    ):
        configured_db = Database.from_settings(spark)
    assert (configured_db.url, configured_db.connections) == (database.url, 3)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(
        ValueError, match="spark.cineledger.jdbc.url"
    ), embedded_database(spark):
        pass
