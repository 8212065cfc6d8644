"""Named queries on classified providers and the provider-by-rank matrix."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, materialize, new_work_dir
from rankscope.operators import impressions, logs, provider_history
from rankscope.operators import rankings as rk
from rankscope.plans.replay import ranked_hits, replayed
from rankscope.plans.search_log import extract_queries
from rankscope.sources.tables import Tables

CLASSIFIED_COLUMNS = [
    "window_start", "window_end", "query_rank", "query", "hit_rank",
    "name", "collection", "type", "label",
]
MATRIX_COLUMNS = ["window_start", "window_end", "type", "name", "hit_rank", "n"]


def classified(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    return rk.classify_providers(ranked_hits(spark, data_dir, config))


def classify_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits with their provider type and type-prefixed label."""
    return classified(spark, data_dir).select(*CLASSIFIED_COLUMNS)


def matrix(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    return rk.rank_matrix(classified(spark, data_dir, config), config.matrix_mode).select(*MATRIX_COLUMNS)


def rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, type, provider and rank: how many top queries show it there."""
    return matrix(spark, data_dir)


def rank_matrix_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with every existing cell marked 1."""
    return matrix(spark, data_dir, dataclasses.replace(DEFAULT, matrix_mode="presence"))


def provider_type_mix_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and provider type: hits, distinct providers and top queries."""
    return rk.provider_type_mix_by_window(classified(spark, data_dir))


def provider_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider over all windows: windows, appearances, best rank, rank-1 count."""
    return rk.provider_exposure_totals(matrix(spark, data_dir))


def rank1_leaders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and type, the providers most often ranked first."""
    return rk.rank1_leaders_by_type(matrix(spark, data_dir))


def provider_churn_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and provider type: providers entering and leaving the report."""
    return rk.provider_churn_by_type(matrix(spark, data_dir))


def provider_rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and type: moves of its best rank between consecutive windows."""
    return rk.provider_rank_volatility(matrix(spark, data_dir))


def daily_provider_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and provider: how many of all searches showed it, and how high."""
    return impressions.daily_provider_impressions(extract_queries(spark, data_dir), Tables(spark, data_dir).search_replies())


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: how often it is searched, answered, and answered without any provider."""
    t = Tables(spark, data_dir)
    searches = logs.search_lines(t.request_log()).where(F.col("reason").isNull())
    return impressions.unmet_search_demand(searches, t.search_replies())


def competing_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: which others of its type searches showed beside it, how often, and which stood higher."""
    return impressions.competing_providers(extract_queries(spark, data_dir), Tables(spark, data_dir).search_replies())


def provider_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and provider: searches that showed it, its share and place, the change on last week and the terms behind it."""
    t = Tables(spark, data_dir)
    searches = logs.search_lines(t.request_log()).where(F.col("reason").isNull())
    return impressions.provider_scorecards(searches, t.search_replies())


def provider_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of which provider each request showed at which place, and from when until when."""
    table = f"{new_work_dir(spark, 'positions')}/history"
    history = provider_history.provider_position_history(Tables(spark, data_dir).search_replies())
    history.write.parquet(table)
    return spark.read.schema(history.schema).parquet(table)


def ranking_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and provider: its rise or fall, split by other searches, missing replies and other results."""
    return provider_history.ranking_change_causes(materialize(replayed(spark, data_dir), "replayed"))
