-- Products listed more than once in the same run.
WITH per_title AS (
    SELECT Snapshot_Timestamp, Product_ID, Variant_Title, COUNT(*) AS n FROM stock_history
    WHERE Product_ID IS NOT NULL AND Variant_Title IS NOT NULL AND Variant_Title <> '' GROUP BY 1, 2, 3)
SELECT Snapshot_Timestamp, Product_ID, CAST(max(n) AS BIGINT) AS copies, CAST(SUM(n) AS BIGINT) AS n_rows
FROM per_title GROUP BY 1, 2 HAVING max(n) > 1
