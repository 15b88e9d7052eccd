-- Suspicious latest states.
, latest AS (
    SELECT Product_ID, Variant_Title, max(Snapshot_Timestamp) AS Snapshot_Timestamp,
           arg_max(Variant_Qty, Snapshot_Timestamp) AS Variant_Qty,
           arg_max_null(Variant_Available, Snapshot_Timestamp) AS Variant_Available
    FROM collapsed GROUP BY 1, 2)
SELECT Product_ID, Variant_Title, 'negative_stock' AS kind, Snapshot_Timestamp, Variant_Qty FROM latest WHERE Variant_Qty < 0
UNION ALL
SELECT Product_ID, Variant_Title, 'available_without_stock', Snapshot_Timestamp, Variant_Qty FROM latest
WHERE Variant_Available AND Variant_Qty <= 0
