"""Readers and writers round-trip the legacy file layouts (file contents made up for the tests)."""

import datetime as dt
import os

from compare import normalised
from dockcast.operators.weather import weather_csv_rows
from dockcast.sources.tables import export_csv, read_csv_export, write_table


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_export_csv_with_header_and_table_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", None, dt.datetime(2024, 1, 1, 1, 0))], "id bigint, s string, x double, ts timestamp_ntz")
    export_csv(df, f"{scratch}/e", header=True)
    assert normalised(read_csv_export(spark, f"{scratch}/e", df.schema, header=True).collect()) == normalised(df.collect())
    assert normalised(write_table(df, f"{scratch}/t").collect()) == normalised(df.collect())


def test_csv_exports_keep_texts_unchanged(spark, scratch):
    texts = [" a ", "", None, "a,b", 'say "hi"', '"', "x\ny", "x\r\ny", "x\ry", "back\\", "\t", "  ", ","]
    rows = [(k, text, None if k % 2 else 0.5, text) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, first string, x double, last string")
    for header in (True, False):
        export_csv(df, f"{scratch}/{header}", header)
        assert sorted(read_csv_export(spark, f"{scratch}/{header}", df.schema, header).collect(), key=lambda r: r["id"]) == rows
