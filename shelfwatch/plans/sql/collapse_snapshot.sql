-- One row per variant and stamp with merged quantity and last non-null attributes.
, final AS (SELECT * FROM collapsed)
SELECT Product_ID, Variant_Title, Snapshot_Timestamp, Variant_Qty, Variant_Price, Product_Handle,
       Product_Title_HE, Product_Available, Variant_Available, n_rows
FROM final
