"""Declared schemas of the landed sports tables and a schema-checked reader.

Reading with a declared schema means a feed that silently drops or renames a column fails fast
instead of producing nulls downstream; Parquet scans still get column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _I, _D, _B = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DT, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "clubs": _schema(("club_id", _L), ("club_name", _S), ("city", _S), ("region", _S), ("lat", _D),
                     ("lon", _D), ("stadium_capacity", _I), ("founded", _I)),
    "club_audience": _schema(("club_id", _L), ("season", _S), ("captured_at", _TS),
                             ("followers_social", _L), ("followers_video", _L), ("season_tickets", _L)),
    "player_seasons": _schema(("player_id", _L), ("player_name", _S), ("season", _S), ("club_id", _L),
                              ("age", _I), ("gp", _L), ("min", _D), ("usg_pct", _D), ("ast_pct", _D),
                              ("reb_pct", _D), ("oreb_pct", _D), ("dreb_pct", _D), ("ts_pct", _D),
                              ("e_tov_pct", _D), ("pace", _D), ("stl_pct", _D), ("blk_pct", _D),
                              ("win_shares", _D), ("salary", _MONEY), ("award_rank", _I), ("nominated", _B)),
    "player_positions": _schema(("person_id", _L), ("position", _S)),
    "matches": _schema(("match_id", _L), ("competition", _S), ("season", _S), ("matchday", _I),
                       ("kickoff", _TS), ("home_club_id", _L), ("away_club_id", _L), ("status", _S),
                       ("home_goals", _I), ("away_goals", _I), ("home_xg", _D), ("away_xg", _D),
                       ("attendance", _L), ("odds_home", _D), ("odds_draw", _D), ("odds_away", _D),
                       ("temperature_c", _D), ("rain_mm", _D), ("wind_kmh", _D), ("updated_at", _TS)),
    "match_events": _schema(("event_id", _L), ("match_id", _L), ("possession", _I), ("seq", _I),
                            ("period", _I), ("minute", _I), ("second", _I), ("event_ts", _TS),
                            ("team_id", _L), ("player_id", _L), ("event_type", _S), ("outcome", _S),
                            ("recipient_id", _L), ("x", _D), ("y", _D), ("end_x", _D), ("end_y", _D),
                            ("xg", _D), ("ingested_at", _TS)),
    "lineup_stints": _schema(("stint_id", _L), ("match_id", _L), ("club_id", _L),
                             ("lineup", T.ArrayType(_L, True)), ("start_minute", _I), ("end_minute", _I),
                             ("goals_for", _I), ("goals_against", _I), ("xg_for", _D), ("xg_against", _D)),
    "fan_posts": _schema(("post_id", _L), ("club_id", _L), ("created_at", _TS), ("ingested_at", _TS),
                         ("author", _S), ("title", _S), ("body", _S), ("score", _I), ("num_comments", _I),
                         ("flair", _S)),
    "transfers": _schema(("transfer_id", _L), ("player_id", _L), ("from_club_id", _L), ("to_club_id", _L),
                         ("transfer_date", _DT), ("season", _S), ("fee", _MONEY), ("kind", _S),
                         ("contract_years", _I)),
    "coach_changes": _schema(("change_id", _L), ("club_id", _L), ("competition", _S), ("season", _S),
                             ("matchday", _I), ("effective_date", _DT), ("reason", _S),
                             ("compensation", _MONEY)),
    "squad_values": _schema(("club_id", _L), ("season", _S), ("competition", _S), ("position_group", _S),
                            ("squad_value", _MONEY), ("goal_contribution", _D), ("valued_at", _DT)),
}

# Columns each table must carry (never null by the feed's promise); the quality gate checks them.
REQUIRED: dict[str, list[str]] = {
    "clubs": ["club_id", "club_name", "city", "region", "lat", "lon", "stadium_capacity"],
    "club_audience": ["club_id", "season", "captured_at", "followers_social"],
    "player_seasons": ["player_id", "player_name", "season", "club_id", "gp", "nominated"],
    "player_positions": ["person_id"],
    "matches": ["match_id", "competition", "season", "matchday", "kickoff", "home_club_id", "away_club_id",
                "status", "home_xg", "away_xg", "odds_draw", "odds_away", "temperature_c", "rain_mm",
                "updated_at"],
    "match_events": ["event_id", "match_id", "possession", "seq", "period", "minute", "second", "event_ts",
                     "team_id", "event_type", "x", "y", "ingested_at"],
    "lineup_stints": ["stint_id", "match_id", "club_id", "lineup", "start_minute", "end_minute",
                      "goals_for", "goals_against", "xg_for", "xg_against"],
    "fan_posts": ["post_id", "club_id", "created_at", "ingested_at", "author", "title", "score",
                  "num_comments"],
    "transfers": ["transfer_id", "player_id", "to_club_id", "transfer_date", "season", "kind"],
    "coach_changes": ["change_id", "club_id", "competition", "season", "matchday", "effective_date", "reason"],
    "squad_values": ["club_id", "season", "competition", "position_group", "goal_contribution", "valued_at"],
}


class SchemaMismatch(ValueError):
    """A landed file lacks a declared column or carries it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a landed table with a declared schema, failing on missing or retyped columns.

    The file's own schema is checked first (a footer read, no data scan), then the data is read
    with the declared schema so types are exactly as documented.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "orc"):
        found = {f.name: f.dataType for f in reader.load(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise SchemaMismatch(f"{path}: missing columns {missing}")
        wrong = [f.name for f in schema.fields if found[f.name] != f.dataType]
        if wrong:
            raise SchemaMismatch(f"{path}: columns with unexpected types {wrong}")
        return reader.load(path).select(*[f.name for f in schema.fields])
    return reader.schema(schema).load(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of ``<name>.parquet`` files."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return read_table(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def stack_periods(frames: dict[str, DataFrame], period: str = "season") -> DataFrame:
    """Tag each frame with its period and stack them by column name (missing columns become NULL)."""
    out = None
    for key, df in frames.items():
        tagged = df.withColumn(period, F.lit(key))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def write_table(df: DataFrame, path: str, columns: list[str] | None = None, partition_by: list[str] | None = None,
                fmt: str = "parquet", header: bool = True) -> DataFrame:
    """Write the listed columns that exist (all when None), optionally one folder per partition
    value, and return the written table read back with the same schema."""
    cols = [c for c in (columns or df.columns) if c in df.columns]
    out = df.select(*cols)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", header).csv(path)
        back = df.sparkSession.read.schema(out.schema).option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)
        back = df.sparkSession.read.format(fmt).load(path)
    return back.select(*cols)
