-- Units sold per variant and calendar month.
, final AS (SELECT Product_ID, Variant_Title, CAST(date_trunc('month', close_date) AS DATE) AS month_start,
                   CAST(SUM(qty_sold) AS BIGINT) AS qty_sold FROM daily_sales GROUP BY 1, 2, 3)
SELECT * FROM final
