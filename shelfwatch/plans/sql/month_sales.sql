-- Units sold per variant and month name, pooled across years.
, final AS (SELECT Product_ID, Variant_Title, Month, CAST(SUM(qty_sold) AS BIGINT) AS qty_sold FROM daily_sales GROUP BY 1, 2, 3)
SELECT * FROM final
