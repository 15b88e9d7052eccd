-- Ids with several handles and handles with several ids.
WITH r AS (SELECT DISTINCT Product_ID, Product_Handle FROM stock_history WHERE Product_ID IS NOT NULL AND Product_Handle IS NOT NULL)
SELECT 'id' AS kind, CAST(Product_ID AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS n_distinct FROM r GROUP BY Product_ID HAVING COUNT(*) > 1
UNION ALL
SELECT 'handle', Product_Handle, CAST(COUNT(*) AS BIGINT) FROM r GROUP BY Product_Handle HAVING COUNT(*) > 1
