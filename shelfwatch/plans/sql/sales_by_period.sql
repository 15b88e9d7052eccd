-- Weekday and month sales per variant with its latest attributes.
, attrs AS (
    SELECT Product_ID, Variant_Title,
           arg_max(Product_Handle, close_date) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
           arg_max(Product_Title_HE, close_date) FILTER (WHERE Product_Title_HE IS NOT NULL) AS Product_Title_HE,
           arg_max(Product_Available, close_date) FILTER (WHERE Product_Available IS NOT NULL) AS Product_Available,
           arg_max(Variant_Available, close_date) FILTER (WHERE Variant_Available IS NOT NULL) AS Variant_Available
    FROM daily GROUP BY 1, 2),
periods AS (
    SELECT Product_ID, Variant_Title, 'Weekday' AS Type, Weekday AS Time_Dimension, CAST(SUM(qty_sold) AS BIGINT) AS qty_sold_total
    FROM daily_sales GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT Product_ID, Variant_Title, 'Month', Month, CAST(SUM(qty_sold) AS BIGINT)
    FROM daily_sales GROUP BY 1, 2, 3, 4)
SELECT CAST(a.Product_ID AS VARCHAR) || '_' || a.Variant_Title AS Product_Variant_ID,
       a.Product_ID, a.Variant_Title, Product_Handle, Product_Title_HE, Product_Available, Variant_Available,
       Time_Dimension, qty_sold_total, Type
FROM attrs a JOIN periods p USING (Product_ID, Variant_Title)
