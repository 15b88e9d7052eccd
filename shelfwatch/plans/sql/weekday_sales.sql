-- Units sold per variant and weekday name.
, final AS (SELECT Product_ID, Variant_Title, Weekday, CAST(SUM(qty_sold) AS BIGINT) AS qty_sold FROM daily_sales GROUP BY 1, 2, 3)
SELECT * FROM final
