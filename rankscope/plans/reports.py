"""Named queries on ranking reports and their keyed, routed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.config import DEFAULT, RankingConfig
from rankscope.operators import reports as rep
from rankscope.plans.rankings import matrix


def position_counts(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    return rep.position_counts_by_type(matrix(spark, data_dir, config))


def position_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, type and provider: its ``rank$count`` position counts."""
    return position_counts(spark, data_dir)


def reports(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    return rep.ranking_reports(position_counts(spark, data_dir, config))


def ranking_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON ranking document per window and provider type."""
    return reports(spark, data_dir)


def records(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """Keyed and routed records of the ranking job under ``config``."""
    return rep.route_partitions(rep.key_records(reports(spark, data_dir, config)), config.partitions)


def key_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports keyed by type and window end."""
    return rep.key_records(reports(spark, data_dir))


def route_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed reports with their output partition (3 partitions)."""
    return records(spark, data_dir)


def report_size_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: reports published and providers listed per report."""
    return rep.report_size_by_type(rep.report_rankings(position_counts(spark, data_dir)))
