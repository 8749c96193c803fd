"""Load a table period by period, each from the first source that can deliver it whole."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_dir
from tidemark.sources.tables import SchemaMismatch, read_table

_log = logging.getLogger(__name__)


class NoSource(RuntimeError):
    """No source delivers a period."""


def load_with_fallback(spark: SparkSession, periods: Sequence[str], sources: dict[str, Callable[[str], str]], schema: T.StructType) -> DataFrame:
    """All rows of all ``periods`` with ``source``, the name of the source that each period came from.

    ``sources`` are tried in order; each gives the path of a period's file. A period counts as
    delivered once every row of it has been read and written to the work folder, so a file that breaks
    off in the middle is as good as missing, and no period is put together from two sources. Failed reads are logged
    with period, source and reason. A period that no source delivers raises :class:`NoSource`.
    """
    folder = run_dir(spark, "loaded")
    for number, period in enumerate(periods):
        for name, path in sources.items():
            try:
                rows = read_table(spark, path(period), schema)
                rows.withColumn("source", F.lit(name)).write.mode("overwrite").parquet(f"{folder}/part={number}")
                break
            except (PySparkException, Py4JJavaError, SchemaMismatch) as error:
                _log.warning("%s: source %s can't be read: %s", period, name, str(error).strip().split("\n")[0])
        else:
            raise NoSource(f"no source delivers {period}")
    return spark.read.schema(T.StructType([*schema, T.StructField("source", T.StringType())])).parquet(*[f"{folder}/part={n}" for n in range(len(periods))])
