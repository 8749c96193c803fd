"""Quality gate over landed tables: row counts, required columns and null shares.

Each table is checked with a single aggregate (one ``count`` per column, NaN counted as null for
floating-point columns), unpivoted into one report row per column. ``enforce`` turns any failing
row into an exception so a pipeline stops before it publishes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import REQUIRED, table_path

MIN_ROWS = 10
MAX_NULL_SHARE = 0.2
REPORT_SCHEMA = "table_name string, column_name string, rows bigint, nulls bigint, null_share double, status string"


class QualityGateFailed(RuntimeError):
    """At least one table failed the gate."""


def _null_count(f: T.StructField) -> F.Column:
    c = F.col(f"`{f.name}`")
    missing = c.isNull()
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    return F.sum(F.when(missing, 1).otherwise(0)).cast("bigint")


def check_table(df: DataFrame, name: str, required: Sequence[str], min_rows: int = MIN_ROWS,
                max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """One report row per column of ``df`` plus one per missing required column."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[_null_count(f).alias(f"_n{i}") for i, f in enumerate(fields)])
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, f in enumerate(fields)])
    rep = agg.select(F.lit(name).alias("table_name"), F.col("_rows").cast("bigint").alias("rows"),
                     F.inline(cells))
    share = F.when(F.col("rows") > 0, F.col("nulls") / F.col("rows"))
    status = (F.when(F.col("rows") < min_rows, "fail").when(share > max_null, "warn").otherwise("ok"))
    rep = rep.select("table_name", "column_name", "rows", "nulls", share.alias("null_share"), status.alias("status"))
    missing = [c for c in required if c not in df.columns]
    if missing:
        miss = df.sparkSession.createDataFrame([(name, c, None, None, None, "fail") for c in missing], REPORT_SCHEMA)
        rep = rep.unionByName(miss)
    return rep


def quality_report(spark: SparkSession, data_dir: str, tables: Sequence[str] | None = None,
                   min_rows: int = MIN_ROWS, max_null: float = MAX_NULL_SHARE) -> DataFrame:
    """The gate's report over the named landed tables (all known tables by default)."""
    names = list(tables or REQUIRED)
    parts = [check_table(spark.read.parquet(table_path(data_dir, n)), n, REQUIRED.get(n, []), min_rows, max_null)
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateFailed` when any report row has status ``fail``; else return the report."""
    failed = report.where(F.col("status") == "fail").select("table_name", "column_name").limit(20).collect()
    if failed:
        raise QualityGateFailed("quality gate failed: " + ", ".join(f"{r.table_name}.{r.column_name}" for r in failed))
    return report
