"""Predict which grants are likely to be removed, so that access reviews can prioritise them."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, timestamp_literal, union_all
from grantbook.functions.joins import join_on
from grantbook.operators.changes import find_grant_runs, build_grant_timeline
from grantbook.operators.snapshots import with_header
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, GRANT, SNAPSHOT_USER_COLUMNS
from grantbook.sources.tables import History

# All features are categorical and known when the row's snapshot is captured. Durations are bucketed by
# powers of two. Age is measured from when a grant was first seen, so a re-added grant is not treated as new.
_FEATURES = {
    "right": "class_desc || ' ' || permission_name",
    "securable": "concat_ws(' ', class_desc, schema_name IS NULL, object_name IS NULL, column_name IS NULL)",
    "granted_as": "state",
    "grantee": "coalesce(account, 'role')",
    "age": "if(first_position = 1, 'original', string(int(log2(2 + datediff(capture_date, first_seen)))))",
    "cadence": "string(int(log2(2 + datediff(capture_date, previous_date))))",
}
_POSITION_KEY = (*DATABASE, "position")
# Maximum number of a database's snapshots collected into one row.
_PAGE_SIZE = 64
_GRANTEE_PAGE_KEY = (*DATABASE, "user_name", "page")


def build_grant_observations(history: History) -> DataFrame:
    """Return one row per grant and usable snapshot, with its features and whether the next snapshot ``removed`` it.

    ``next_date`` and ``removed`` are null in a database's last snapshot. Each run of consecutive snapshots
    stays a single row until all joins are done, which avoids shuffling a grant once per snapshot.
    """
    snapshots = build_grant_timeline(history)
    first_seen_dates = snapshots.selectExpr(
        *DATABASE, "position AS first_position", "capture_date AS first_seen"
    )
    pages_expr = f"explode(sequence(position div {_PAGE_SIZE}, (end_position - 1) div {_PAGE_SIZE})) AS page"
    runs = materialize(find_grant_runs(history, snapshots).selectExpr("*", pages_expr))
    added_grant_runs = join_on(
        runs.where("first_position > 1"),
        first_seen_dates,
        [*DATABASE, "first_position"],
    )
    dated_runs = union_all(
        [runs.where("first_position = 1"), added_grant_runs]
    ).withColumnRenamed("position", "start_position")
    exploded_runs = join_on(
        dated_runs,
        _build_snapshot_calendars(history, snapshots, runs),
        _GRANTEE_PAGE_KEY,
        strategy="merge",
    ).selectExpr("* EXCEPT (calendar)", "inline(calendar)")
    return exploded_runs.where(
        "position >= start_position AND position < end_position"
    ).selectExpr(
        "snapshot_id",
        *DATABASE,
        "capture_date",
        "next_date",
        *GRANT,
        "if(next_date IS NULL, NULL, position = end_position - 1) AS removed",
        *(f"{feature_expr} AS {name}" for name, feature_expr in _FEATURES.items()),
    )


def _build_snapshot_calendars(
    history: History, snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build a ``calendar`` array of snapshots and ``account`` types for each grantee and ``page`` in ``runs``."""
    previous_dates = snapshots.selectExpr(
        *DATABASE, "position + 1 AS position", "capture_date AS previous_date"
    )
    next_dates = snapshots.selectExpr(
        *DATABASE, "position - 1 AS position", "capture_date AS next_date"
    )
    snapshot_dates = join_on(
        join_on(snapshots, previous_dates, _POSITION_KEY, "left"),
        next_dates,
        _POSITION_KEY,
        "left",
    )
    page_expr = f"position div {_PAGE_SIZE} AS page"
    fields = ("position", "snapshot_id", "capture_date", "previous_date", "next_date")
    captures = aggregate(
        snapshot_dates,
        [*DATABASE, page_expr],
        captures=f"collect_list(struct({', '.join(fields)}))",
    )
    users = aggregate(
        history.users,
        SNAPSHOT_USER_COLUMNS,
        is_disabled="bool_or(is_disabled)",
        user_type="min(user_type)",
    )
    accounts = aggregate(
        with_header(users, snapshots),
        [*DATABASE, "user_name", page_expr],
        accounts="map_from_entries(collect_list((position, if(is_disabled, 'disabled', user_type))))",
    )
    grantees = join_on(
        runs.selectExpr(*_GRANTEE_PAGE_KEY).distinct(),
        accounts,
        _GRANTEE_PAGE_KEY,
        "left",
    )
    entry_expr = f"struct({', '.join(f'at.{name} AS {name}' for name in fields)}, accounts[at.position] AS account)"
    grantee_pages = join_on(grantees, captures, [*DATABASE, "page"])
    return materialize(
        grantee_pages.selectExpr(
            *_GRANTEE_PAGE_KEY, f"transform(captures, at -> {entry_expr}) AS calendar"
        )
    )


def fit_model(observations: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression on the observations whose label was known before ``cutoff``.

    Observations are pre-aggregated by feature combination. Training then reads a few thousand weighted
    rows regardless of history length, in a fixed order that makes the fit deterministic.
    """
    labelled = observations.where(f"next_date < {timestamp_literal(cutoff)}")
    counts = aggregate(
        labelled, [*_FEATURES, "double(removed) AS label"], weight="double(count(*))"
    )
    # Add one pseudo-observation per class so that the model can still be fitted on an empty or unchanged history.
    prior = observations.sparkSession.sql(
        "SELECT explode(array(0D, 1D)) AS label, 1D AS weight"
    )
    training_data = materialize(
        union_all([counts, prior])
        .repartition(1)
        .sortWithinPartitions(*_FEATURES, "label")
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=50
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score_grants(model: PipelineModel, observations: DataFrame) -> DataFrame:
    """Return ``observations`` with ``score``, the probability that the grant is absent from the next snapshot."""
    scored = model.transform(observations).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return scored.selectExpr(*observations.columns, "score").drop(*_FEATURES)


def predict_grant_removal(
    history: History, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on the history before ``cutoff``, save the model, and score the later grants whose label is known.

    To score future snapshots, load the model with ``PipelineModel.load`` and pass it to :func:`score_grants`.
    """
    observations = build_grant_observations(history).where("next_date IS NOT NULL")
    model = fit_model(observations, cutoff)
    model.save(model_dir)
    held_out = observations.where(f"capture_date >= {timestamp_literal(cutoff)}")
    return score_grants(model, held_out).selectExpr(
        "snapshot_id", *GRANT, "removed", "score"
    )
