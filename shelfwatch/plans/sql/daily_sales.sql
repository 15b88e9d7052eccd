-- Units sold per variant and observed day.
, final AS (SELECT * FROM daily_sales)
SELECT Product_ID, Variant_Title, close_date, Variant_Qty, qty_change, qty_sold, Weekday, Month FROM final
