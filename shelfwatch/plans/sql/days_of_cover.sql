-- Days of cover at the average sales of the last 28 dates.
, lastd AS (SELECT max(CAST(Snapshot_Timestamp AS DATE)) AS d FROM stock_history),
rate AS (
    SELECT Product_ID, Variant_Title, CAST(SUM(qty_sold) AS DOUBLE) / 28.0 AS avg_daily_sold
    FROM daily_sales, lastd WHERE close_date >= lastd.d - INTERVAL 27 DAY GROUP BY 1, 2),
latest AS (SELECT Product_ID, Variant_Title, arg_max(Variant_Qty, Snapshot_Timestamp) AS Variant_Qty FROM collapsed GROUP BY 1, 2)
SELECT r.Product_ID, r.Variant_Title, l.Variant_Qty, r.avg_daily_sold,
       CASE WHEN l.Variant_Qty > 0 AND r.avg_daily_sold > 0 THEN l.Variant_Qty / r.avg_daily_sold END AS days_of_cover
FROM rate r JOIN latest l USING (Product_ID, Variant_Title)
