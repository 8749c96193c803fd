import logging

import pytest
from pyspark.sql import types as T

from tidemark.sources.fallback import NoSource, load_with_fallback

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_a_broken_file_falls_back_and_is_logged(spark, tmp_path, caplog):
    for source, periods in (("first", "ab"), ("second", "abc")):
        for p in periods:
            spark.createDataFrame([(i, f"{source}-{p}") for i in range(2000)], SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{source}/{p}.parquet")
    # made-up damage: the footer stays readable, the data in front of it does not
    (file,) = (tmp_path / "first/b.parquet").glob("part-*")
    body = bytearray(file.read_bytes())
    body[4:400] = b"\xff" * 396
    file.write_bytes(body)
    for crc in (tmp_path / "first/b.parquet").glob(".part-*.crc"):
        crc.write_bytes(b"")
    sources = {s: lambda p, s=s: f"{tmp_path}/{s}/{p}.parquet" for s in ("first", "second")}
    with caplog.at_level(logging.WARNING):
        rows = load_with_fallback(spark, "abc", sources, SCHEMA).collect()
    assert len(rows) == 6000 and {(r.name, r.source) for r in rows} == {("first-a", "first"), ("second-b", "second"), ("second-c", "second")}
    assert [r.getMessage().split(":")[0:2] for r in caplog.records] == [["b", " source first can't be read"], ["c", " source first can't be read"]]
    with pytest.raises(NoSource, match="no source delivers d"):
        load_with_fallback(spark, "ad", sources, SCHEMA)
