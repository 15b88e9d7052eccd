-- Sales valued at the price in force at each stamp.
, priced AS (
    SELECT *, last_value(Variant_Price IGNORE NULLS) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_in_force,
           CASE WHEN qty_change < 0 THEN -qty_change ELSE 0 END AS units_sold
    FROM moves)
SELECT Product_ID, Variant_Title, CAST(SUM(units_sold) AS BIGINT) AS Total_Sales,
       CAST(SUM(units_sold * price_in_force) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(CASE WHEN price_in_force IS NULL THEN units_sold ELSE 0 END) AS BIGINT) AS unpriced_units
FROM priced GROUP BY 1, 2
