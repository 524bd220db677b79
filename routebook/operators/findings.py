"""Validate rows against named rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_findings(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and matching rule, with the rule name in ``finding``."""
    findings = F.array(*(F.when(condition, name) for name, condition in rules.items()))
    return df.withColumn("finding", F.explode(findings)).where(
        F.col("finding").isNotNull()
    )
