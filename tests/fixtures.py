"""Small hand-built inputs with the cases that decide correctness."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwatch.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# (row_seq, Product_ID, Variant_Title, stamp, qty, price).  Covers: the first
# snapshot as a baseline, gaps, a restock after a sale, a price change and a
# missing latest price (Red); repeated listings in one snapshot that are
# summed, with the last non-null price winning (Blue); a single observation
# (Solo); an all-null quantity that counts as 0 (Gap); no price at all and
# one month in two years (NoPrice); null keys that are ignored.
SERIES_ROWS = [
    (1, 10000001, "Red", "2025-06-28 09:00", 10, "20.00"),
    (2, 10000001, "Red", "2025-06-28 21:00", 8, "20.00"),
    (3, 10000001, "Red", "2025-06-29 09:00", 3, "20.00"),
    (4, 10000001, "Red", "2025-06-29 21:00", 12, "25.00"),
    (5, 10000001, "Red", "2025-07-01 09:00", 7, None),
    (6, 10000001, "Blue", "2025-06-28 09:00", 2, "10.00"),
    (7, 10000001, "Blue", "2025-06-28 09:00", 2, "11.00"),
    (8, 10000001, "Blue", "2025-06-29 09:00", -1, None),
    (9, 10000002, "Solo", "2025-06-30 09:00", 6, "4.50"),
    (10, 10000003, "Gap", "2025-06-28 09:00", 5, "2.00"),
    (11, 10000003, "Gap", "2025-06-29 09:00", None, "2.00"),
    (12, 10000003, "Gap", "2025-06-30 09:00", 5, "2.00"),
    (13, 10000004, "NoPrice", "2024-06-29 09:00", 9, None),
    (14, 10000004, "NoPrice", "2024-06-30 09:00", 6, None),
    (15, 10000004, "NoPrice", "2025-06-29 09:00", 4, None),
    (16, None, "Red", "2025-06-28 09:00", 99, "1.00"),
    (17, 10000002, None, "2025-06-28 09:00", 99, "1.00"),
]


def history_row(row_seq, pid, title, stamp, qty, price, **extra):
    base = {c: None for c in HISTORY_COLUMNS}
    base.update(
        Product_Page="https://shop.example/products/item",
        Product_Handle=f"item-{pid}",
        Product_Title_HE=f"Item {pid}",
        Product_ID=pid,
        Product_Available=True,
        Price_Max=Decimal("100"),
        Price_Min=Decimal("1"),
        Variant_Title=title,
        Variant_Available=qty is not None and qty > 0,
        Variant_Qty=qty,
        Variant_Price=None if price is None else Decimal(price),
        Variant_Currency="ILS",
        Snapshot_Timestamp=ts(stamp),
        row_seq=row_seq,
    )
    base.update(extra)
    return tuple(base[c] for c in HISTORY_COLUMNS)


def series_history(spark, rows=SERIES_ROWS):
    return spark.createDataFrame([history_row(*r) for r in rows], HISTORY_SCHEMA)
