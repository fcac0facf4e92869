"""Declarative data quality checks. Each returns its violating rows and passes if there are none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import (
    any_null,
    row_multiplicity,
    true_condition_names,
    sum_or_zero,
)
from adcadence.operators.frames import union_by_name
from adcadence.sources.schemas import Tables


@dataclass(frozen=True)
class RowCheck:
    """Row-level check: each row of ``model`` matching the SQL predicate ``fails_when`` fails."""

    model: str
    rule: str
    fails_when: str
    shown: Sequence[str] = ("*",)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows."""
        return df.filter(self.fails_when).select(*self.shown)


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check on the SQL expressions in ``key``: each duplicated key is one failure."""

    model: str
    rule: str
    key: Sequence[str]
    among: str = "true"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys with their ``record_count``."""
        key_counts = _count_by_key(df.filter(self.among), *map(F.expr, self.key))
        return key_counts.filter(F.col("record_count") > 1)


@dataclass(frozen=True)
class AcceptedValuesCheck:
    """Each distinct value of ``column`` not in ``accepted`` is one failure; nulls pass."""

    model: str
    column: str
    accepted: Sequence[str]

    @property
    def rule(self) -> str:
        """The check's name within its model."""
        return f"accepted_values.{self.column}"

    def unexpected(self) -> Column:
        """Return the column's value if it is not accepted, otherwise null."""
        return F.when(~F.col(self.column).isin(*self.accepted), F.col(self.column))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each unexpected ``value`` with its ``record_count``."""
        value = F.col(self.column)
        return _count_by_key(
            df.filter(~value.isin(*self.accepted)), value.alias("value")
        )


Check = RowCheck | UniqueCheck | AcceptedValuesCheck


def not_null(model: str, *columns: str) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [
        RowCheck(model, f"not_null.{name}", f"`{name}` IS NULL") for name in columns
    ]


def unique(model: str, column: str) -> UniqueCheck:
    """Build a uniqueness check for the column, ignoring nulls."""
    return UniqueCheck(
        model, f"unique.{column}", [f"`{column}`"], among=f"`{column}` IS NOT NULL"
    )


def find_missing_values(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row per null required value, with its ``column_name`` and the required columns."""
    missing = F.explode(
        true_condition_names({name: F.isnull(name) for name in required})
    )
    return df.filter(any_null(*required)).select(
        missing.alias("column_name"), *required
    )


def run_checks(models: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return ``(model, check_name, failures, passed)`` for every check, failed or not."""
    results = check_models(models, checks, {}).select("model", F.inline("results"))
    return results.withColumn("passed", F.col("failures") == 0)


def check_models(
    models: Tables, checks: Sequence[Check], sum_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per scan of a ``model``, with the ``results`` of the checks in that scan.

    Each uniqueness check needs its own scan. All other checks share one, which also computes the
    ``row_count`` and the ``total`` of the model's column in ``sum_columns``.
    """
    scans = []
    for model, df in models.items():
        model_checks = [check for check in checks if check.model == model]
        unique_checks = [
            check for check in model_checks if isinstance(check, UniqueCheck)
        ]
        shared_checks = [check for check in model_checks if check not in unique_checks]
        shared_scan = _run_shared_scan(df, shared_checks, sum_columns.get(model))
        unique_scans = [
            check.violations(df).agg(
                F.array(_result_struct(check, F.count("*"))).alias("results")
            )
            for check in unique_checks
        ]
        scans += [
            scan.withColumn("model", F.lit(model))
            for scan in (shared_scan, *unique_scans)
        ]
    return union_by_name(scans)


def _run_shared_scan(
    df: DataFrame, checks: Sequence[Check], sum_column: str | None
) -> DataFrame:
    """Run the checks in one scan: pre-aggregate by unexpected values, then aggregate globally."""
    unexpected_values = []
    failure_counts = []
    results = []
    for index, check in enumerate(checks):
        name = f"check_{index}"
        if isinstance(check, RowCheck):
            failure_counts.append(F.count_if(F.expr(check.fails_when)).alias(name))
            results.append(_result_struct(check, sum_or_zero(name)))
        else:
            unexpected_values.append(check.unexpected().alias(name))
            results.append(_result_struct(check, F.count_distinct(name)))
    total = F.sum(sum_column or F.lit(None).cast("decimal")).alias("total")
    groups = df.groupBy(*unexpected_values).agg(
        F.count("*").alias("row_count"), total, *failure_counts
    )
    return groups.agg(
        F.array(*results)
        .cast("array<struct<check_name string, failures long>>")
        .alias("results"),
        sum_or_zero("row_count").alias("row_count"),
        F.sum("total").alias("total"),
    )


def _result_struct(check: Check, failures: Column) -> Column:
    name = F.lit(f"{check.model}.{check.rule}")
    return F.struct(name.alias("check_name"), failures.alias("failures"))


def _count_by_key(df: DataFrame, *keys: Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(row_multiplicity(df)).alias("record_count"))
