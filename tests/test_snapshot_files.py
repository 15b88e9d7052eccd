"""Landed snapshot files: discovery, CSV splitting and typing, quarantine, layouts."""

import csv
import datetime as dt
import io
import re
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwatch.schemas import SNAPSHOT_FILES_SCHEMA


def landing(spark, entries):
    rows = [(p, dt.datetime.fromisoformat(t), text) for p, t, text in entries]
    return spark.createDataFrame(rows, SNAPSHOT_FILES_SCHEMA)


def csv_text(header, rows):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    return buf.getvalue()


FULL = [
    "https://shop.example/products/pack", "pack", 'תיק "שטח" גדול', "81000000001", "True", "1250.0", "99.9",
    "2022-11-27 13:42:00+02:00", "Packs, Sale \\u0026 More", "Red ", "True", "-2", "99.9", "ILS",
    "2022-11-27", "13:42:00", "['Packs', 'Sale \\\\u0026 More']",
]


def test_date_only_instants_are_utc(spark):
    from shelfwatch.functions.expressions import parse_instant

    df = spark.createDataFrame([("2025-06-02",)], "v string")
    assert df.select(F.unix_timestamp(parse_instant("v"))).first()[0] == 1748822400
