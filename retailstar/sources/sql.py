"""Parameterised SQL over the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators.fact import Star


def register_star(star: Star, prefix: str = "") -> list[str]:
    """Register the star's tables as temporary views named after the tables."""
    names = []
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def sql_query(spark: SparkSession, star: Star, sql: str, params: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) over the star's tables.

    Errors raise (a bad query never returns an empty result). The SQL is
    analysed eagerly, so a wrong column or table fails here, not later.
    """
    register_star(star)
    return spark.sql(sql, args=params or {})
