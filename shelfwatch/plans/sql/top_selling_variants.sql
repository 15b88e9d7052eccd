-- The twenty best-selling variants.
, totals AS (
    SELECT Product_ID, Variant_Title,
           CAST(SUM(CASE WHEN qty_change < 0 THEN -qty_change ELSE 0 END) AS BIGINT) AS Total_Sales,
           CAST(round_even(arg_max(Variant_Price, Snapshot_Timestamp) FILTER (WHERE Variant_Price IS NOT NULL), 2) AS DECIMAL(18,2)) AS Variant_Price
    FROM moves GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY Total_Sales DESC, Product_ID, Variant_Title) AS INTEGER) AS rank,
       Product_ID, Variant_Title, CAST(Product_ID AS VARCHAR) || '_' || Variant_Title AS Product_Variant_ID,
       Total_Sales, CAST(Total_Sales * Variant_Price AS DECIMAL(38,2)) AS Revenue
FROM totals ORDER BY rank LIMIT 20
