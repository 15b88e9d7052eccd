-- Intervals of unchanged price, titles, handle and flags.
, flagged AS (
    SELECT *, CASE WHEN lag(Snapshot_Timestamp) OVER w IS NULL
                     OR Variant_Price IS DISTINCT FROM lag(Variant_Price) OVER w
                     OR Product_Title_HE IS DISTINCT FROM lag(Product_Title_HE) OVER w
                     OR Product_Handle IS DISTINCT FROM lag(Product_Handle) OVER w
                     OR Product_Available IS DISTINCT FROM lag(Product_Available) OVER w
                     OR Variant_Available IS DISTINCT FROM lag(Variant_Available) OVER w
                   THEN 1 ELSE 0 END AS starts
    FROM collapsed WINDOW w AS (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp)),
numbered AS (
    SELECT *, SUM(starts) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp ROWS UNBOUNDED PRECEDING) AS iid
    FROM flagged),
iv AS (
    SELECT Product_ID, Variant_Title, iid, min(Snapshot_Timestamp) AS valid_from,
           arg_min(Variant_Price, Snapshot_Timestamp) AS Variant_Price,
           arg_min(Product_Title_HE, Snapshot_Timestamp) AS Product_Title_HE,
           arg_min(Product_Handle, Snapshot_Timestamp) AS Product_Handle,
           arg_min(Product_Available, Snapshot_Timestamp) AS Product_Available,
           arg_min(Variant_Available, Snapshot_Timestamp) AS Variant_Available
    FROM numbered GROUP BY 1, 2, 3)
SELECT Product_ID, Variant_Title, valid_from,
       lead(valid_from) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY valid_from) IS NULL AS is_current,
       Variant_Price, Product_Title_HE, Product_Handle, Product_Available, Variant_Available
FROM iv
