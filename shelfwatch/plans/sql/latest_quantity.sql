-- Quantity at each variant's latest stamp.
, final AS (SELECT Product_ID, Variant_Title, max(Snapshot_Timestamp) AS last_seen,
                   arg_max(Variant_Qty, Snapshot_Timestamp) AS Variant_Qty FROM collapsed GROUP BY 1, 2)
SELECT * FROM final
