-- Rises in stock between consecutive stamps.
, final AS (SELECT * FROM moves WHERE qty_change > 0)
SELECT Product_ID, Variant_Title, Snapshot_Timestamp, prev_timestamp, prev_qty AS qty_before,
       Variant_Qty AS qty_after, CAST(qty_change AS BIGINT) AS units_added FROM final
