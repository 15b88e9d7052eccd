-- Inventory report summed per product.
, totals AS (
    SELECT Product_ID, Variant_Title,
           CAST(SUM(CASE WHEN qty_change < 0 THEN -qty_change ELSE 0 END) AS BIGINT) AS Total_Sales,
           CAST(SUM(CASE WHEN qty_change > 0 THEN qty_change ELSE 0 END) AS BIGINT) AS Total_Added,
           CAST(round_even(arg_max(Variant_Price, Snapshot_Timestamp) FILTER (WHERE Variant_Price IS NOT NULL), 2) AS DECIMAL(18,2)) AS Variant_Price,
           arg_max(Product_Handle, Snapshot_Timestamp) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
           arg_max(Variant_Qty, Snapshot_Timestamp) AS Variant_Qty
    FROM moves GROUP BY 1, 2),
report AS (
    SELECT *, CAST(Product_ID AS VARCHAR) || '_' || Variant_Title AS Product_Variant_ID,
           CAST(Total_Sales * Variant_Price AS DECIMAL(38,2)) AS Revenue,
           CAST(CASE WHEN Variant_Qty > 0 THEN Variant_Qty * Variant_Price ELSE 0 END AS DECIMAL(38,2)) AS Inventory_Value,
           CAST(CASE WHEN Variant_Qty < 0 THEN Variant_Qty * Variant_Price ELSE 0 END AS DECIMAL(38,2)) AS Refund_Liability
    FROM totals)
SELECT Product_ID,
       arg_max(Product_Handle, Product_Variant_ID) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
       CAST(COUNT(*) AS BIGINT) AS n_variants,
       CAST(SUM(Total_Sales) AS BIGINT) AS Total_Sales, CAST(SUM(Total_Added) AS BIGINT) AS Total_Added,
       CAST(SUM(Variant_Qty) AS BIGINT) AS Variant_Qty,
       CAST(SUM(Revenue) AS DECIMAL(38,2)) AS Revenue,
       CAST(SUM(Inventory_Value) AS DECIMAL(38,2)) AS Inventory_Value,
       CAST(SUM(Refund_Liability) AS DECIMAL(38,2)) AS Refund_Liability
FROM report GROUP BY Product_ID
