"""The catalog store: the ``films``, ``genres`` and ``film_genres`` tables and the analysis view over them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineledger import schemas
from cineledger.operators.catalog import Catalog, films_view
from cineledger.operators.rows import count_rows
from cineledger.session import create_report_df
from cineledger.sources.table_set import (
    Snapshot,
    Table,
    TableSet,
    Transaction,
    commit_listeners,
)

VIEW_NAME = "v_films_enriched"
MAX_FILM_ID_KEY = "highest_film_id"
STORE_TABLES = (
    Table(
        "films",
        schemas.FILMS,
        key=("tmdb_id",),
        clustered_by=("release_year", "tmdb_id"),
    ),
    Table("genres", schemas.GENRES),
    Table("film_genres", schemas.FILM_GENRES, clustered_by=("film_id", "genre_id")),
    Table(
        "merged_films",
        {"film_id": "bigint", "tmdb_id": "bigint", "survivor_id": "bigint"},
    ),
)


class CatalogStore(TableSet):
    """The three catalog tables and a log of merged films. Constraints are enforced by ``plans.loading``."""

    def __init__(self, spark: SparkSession, root: str, sql_prefix: str = ""):
        """``sql_prefix`` is prepended to the temp view names to avoid collisions between stores."""
        super().__init__(spark, root, STORE_TABLES)
        self.sql_prefix = sql_prefix

    def catalog(self, snapshot: Snapshot | None = None) -> Catalog:
        """Read all three tables from the same snapshot, defaulting to the current one."""
        snapshot = snapshot or self.snapshot()
        return Catalog(*(self.read(name, snapshot) for name in Catalog._fields))

    def table_counts(self) -> tuple[int, ...]:
        """Return the row counts of ``films``, ``genres`` and ``film_genres``."""
        return tuple(count_rows(self.catalog()._asdict()).first())

    def create_schema(self) -> None:
        """Create any missing tables and register the temp views. Existing data is preserved."""
        self.create()
        self.register()

    def register(self) -> None:
        """Register the tables and the analysis view as temp views in this session.

        The views are refreshed on every commit that this process makes to the store, from any instance or stream.
        """
        catalog = self.catalog()
        for name, df in {**catalog._asdict(), VIEW_NAME: films_view(catalog)}.items():
            df.createOrReplaceTempView(self.sql_prefix + name)
        commit_listeners[self.spark._jsparkSession.sessionUUID(), self.sql_prefix] = (
            self.folder.absolute_root(),
            self.register,
        )

    def sql_objects(self) -> dict[str, DataFrame]:
        """Return the temp views for the tables and analysis view, refreshed to include commits by other processes."""
        self.register()
        return {
            name: self.spark.table(self.sql_prefix + name)
            for name in (*Catalog._fields, VIEW_NAME)
        }


def get_max_film_id(txn: Transaction) -> int:
    """Return the surrogate key high-water mark. It is committed with the tables, so deleted ids are never reused.

    Only imported tables need a scan. It includes ``film_genres`` so that a new film cannot inherit orphaned links.
    """
    if MAX_FILM_ID_KEY not in txn.marks:
        used_ids = (
            txn.read("films")
            .select("film_id")
            .union(txn.read("film_genres").select("film_id"))
        )
        txn.marks[MAX_FILM_ID_KEY] = max(
            [0, *(row.film_id for row in used_ids.orderBy(F.desc("film_id")).take(1))]
        )
    return txn.marks[MAX_FILM_ID_KEY]


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column in schema order, with ``column_name``, 1-based ``column_no`` and ``data_type``."""
    rows = (
        (name, column_no, data_type)
        for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return create_report_df(
        df.sparkSession,
        rows,
        {"column_name": "string", "column_no": "int", "data_type": "string"},
    )
