"""Run the mining jobs on a data directory. Output directories must not exist yet, and default to scratch paths."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantbook.defaults import REMOVAL_LEARNING_CUTOFF, ROLE_LEARNING_CUTOFF
from grantbook.mining import (
    candidate_roles,
    outliers,
    recommendation,
    removal_risk,
    similarity,
)
from grantbook.scratch import materialize, scratch_path
from grantbook.sources.tables import DataDir, History


def similar_users(
    spark: SparkSession, data_dir: DataDir, min_similarity: float = 0.8
) -> DataFrame:
    """Return pairs of users in the same database with near-identical access."""
    return similarity.similar_users(History.read(spark, data_dir), min_similarity)


def mine_roles(
    spark: SparkSession, data_dir: DataDir, roles_dir: str | None = None
) -> DataFrame:
    """Group users into candidate roles, and write each role's grants to ``roles_dir``."""
    roles = candidate_roles.mine_roles(History.read(spark, data_dir))
    materialize(roles.grants, roles_dir)
    return roles.members


def recommend_roles(
    spark: SparkSession, data_dir: DataDir, cutoff: datetime = ROLE_LEARNING_CUTOFF
) -> DataFrame:
    """Return the two roles that each user is most likely to need after ``cutoff``."""
    return recommendation.recommend_roles(History.read(spark, data_dir), cutoff)


def predict_grant_removal(
    spark: SparkSession,
    data_dir: DataDir,
    model_dir: str | None = None,
    cutoff: datetime = REMOVAL_LEARNING_CUTOFF,
) -> DataFrame:
    """Train and save a grant removal model, then score the grants observed since ``cutoff``."""
    history = History.read(spark, data_dir)
    return removal_risk.predict_grant_removal(
        history, cutoff, model_dir or scratch_path(spark)
    )


def unusual_access_scores(
    spark: SparkSession, data_dir: DataDir, lookback_days: int = 30
) -> DataFrame:
    """Rank all users by how far their access deviates from that of their peers and from their own baseline."""
    return outliers.score_unusual_access(History.read(spark, data_dir), lookback_days)
