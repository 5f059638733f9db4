"""Detect null and distribution drift between a batch and the store, which range checks cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineledger.operators.ordering import with_running_total
from cineledger.operators.rows import union_by_name
from cineledger.schemas import MEASURES
from cineledger.session import create_report_df
from cineledger.workspace import materialize_for_join, materialize

_GROUP_KEYS = ["year_label", "measure"]
_STORED_SCALES = {"vote_average": 2, "popularity": 3}
# Values outside the storable range can be clamped to this limit without changing the KS distance.
_STORED_VALUE_LIMIT = 1e20


def compute_batch_drift(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute batch and store counts and the Kolmogorov-Smirnov distance per measure, by release year and overall.

    The distance is exact: the maximum difference between the two empirical CDFs, computed with a running total.
    """
    default_groups = create_report_df(
        batch.sparkSession,
        [("all", name) for name in MEASURES],
        dict.fromkeys(_GROUP_KEYS, "string"),
    )
    combined = union_by_name(
        [
            _unpivot_measures(batch).selectExpr("*", "1 batch"),
            _unpivot_measures(stored).selectExpr("*", "1 stored"),
            default_groups,
        ]
    )
    counts = combined.groupBy(*_GROUP_KEYS, "value").agg(
        F.count("batch").alias("batch"), F.count("stored").alias("stored")
    )
    counts = materialize(counts, "value-counts")
    count_exprs = (
        F.expr(f"sum(if(value IS {null_check}, {source}, 0)) AS {prefix}_{source}")
        for source in ("batch", "stored")
        for prefix, null_check in (("n", "NOT NULL"), ("nulls", "NULL"))
    )
    totals = counts.groupBy(_GROUP_KEYS).agg(*count_exprs)
    # Scale both CDFs by the product of the sample sizes so that their difference is an integer.
    cdf_delta = F.expr(
        "CAST(batch AS DECIMAL(18)) * n_stored - CAST(stored AS DECIMAL(18)) * n_batch"
    )
    deltas = (
        counts.dropna()
        .join(materialize_for_join(totals, "totals"), _GROUP_KEYS)
        .select(*_GROUP_KEYS, "value", cdf_delta.alias("step"))
    )
    max_gaps = (
        with_running_total(deltas, _GROUP_KEYS, ["value"], "step")
        .groupBy(_GROUP_KEYS)
        .agg(F.max(F.abs("before")).alias("gap"))
    )
    ks_distance = F.try_divide(
        F.col("gap").cast("double"), F.col("n_batch").cast("double") * F.col("n_stored")
    )
    return (
        totals.join(max_gaps, _GROUP_KEYS, "left")
        .withColumn("distance", ks_distance)
        .drop("gap")
    )


def _unpivot_measures(films: DataFrame) -> DataFrame:
    """Round measures to the stored scale and unpivot them, once for the release year and once for ``all``."""
    measure_cols = {name: F.col(name) for name in MEASURES}
    for name, scale in _STORED_SCALES.items():
        clamped = F.when(
            F.abs(name) > _STORED_VALUE_LIMIT, F.signum(name) * _STORED_VALUE_LIMIT
        ).otherwise(F.col(name))
        measure_cols[name] = clamped.cast(f"decimal(24,{scale})")
    year_labels = F.array(
        F.coalesce(F.col("release_year").cast("string"), F.lit("unknown")), F.lit("all")
    )
    wide = films.select(
        F.explode(year_labels).alias("year_label"),
        *(col.cast("decimal(24,3)").alias(name) for name, col in measure_cols.items()),
    )
    return wide.unpivot("year_label", list(MEASURES), "measure", "value")
