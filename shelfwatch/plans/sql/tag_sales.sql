-- Sales per tag of each variant's latest tag list.
, totals AS (
    SELECT Product_ID, Variant_Title,
           CAST(SUM(CASE WHEN qty_change < 0 THEN -qty_change ELSE 0 END) AS BIGINT) AS Total_Sales,
           CAST(round_even(arg_max(Variant_Price, Snapshot_Timestamp) FILTER (WHERE Variant_Price IS NOT NULL), 2) AS DECIMAL(18,2)) AS Variant_Price,
           arg_max(Tags_List, Snapshot_Timestamp) FILTER (WHERE Tags_List IS NOT NULL) AS Tags_List
    FROM moves GROUP BY 1, 2),
tagged AS (
    SELECT DISTINCT Product_ID, Variant_Title, Total_Sales, CAST(Total_Sales * Variant_Price AS DECIMAL(38,2)) AS Revenue,
           unnest(Tags_List) AS tag
    FROM totals WHERE Tags_List IS NOT NULL)
SELECT tag, CAST(COUNT(*) AS BIGINT) AS n_variants, CAST(SUM(Total_Sales) AS BIGINT) AS Total_Sales,
       CAST(SUM(Revenue) AS DECIMAL(38,2)) AS Revenue
FROM tagged GROUP BY tag
