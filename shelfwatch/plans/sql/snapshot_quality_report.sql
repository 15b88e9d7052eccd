-- Per-run row counts, null keys, unreadable quantities, repeats and copies.
WITH base AS (
    SELECT *, Product_ID IS NOT NULL AND Variant_Title IS NOT NULL AND Variant_Title <> '' AS complete FROM stock_history),
dist AS (SELECT Snapshot_Timestamp, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stock_history) GROUP BY 1)
SELECT b.Snapshot_Timestamp, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE NOT complete) AS BIGINT) AS n_null_key,
       CAST(COUNT(*) FILTER (WHERE Variant_Qty IS NULL) AS BIGINT) AS n_null_qty,
       CAST(COUNT(DISTINCT (Product_ID, Variant_Title)) FILTER (WHERE complete) AS BIGINT) AS n_variants,
       CAST(COUNT(*) FILTER (WHERE complete)
            - COUNT(DISTINCT (Product_ID, Variant_Title)) FILTER (WHERE complete) AS BIGINT) AS n_repeat_key,
       CAST(COUNT(*) - any_value(d.distinct_rows) AS BIGINT) AS n_exact_duplicates
FROM base b JOIN dist d ON b.Snapshot_Timestamp IS NOT DISTINCT FROM d.Snapshot_Timestamp
GROUP BY b.Snapshot_Timestamp
