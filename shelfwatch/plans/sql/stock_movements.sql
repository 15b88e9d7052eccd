-- Change since the previous stamp, split into units sold and units added.
, final AS (SELECT * FROM moves)
SELECT Product_ID, Variant_Title, Snapshot_Timestamp, prev_timestamp, Variant_Qty,
       CAST(qty_change AS BIGINT) AS qty_change,
       CAST(CASE WHEN qty_change < 0 THEN -qty_change ELSE 0 END AS BIGINT) AS units_sold,
       CAST(CASE WHEN qty_change > 0 THEN qty_change ELSE 0 END AS BIGINT) AS units_added
FROM final
