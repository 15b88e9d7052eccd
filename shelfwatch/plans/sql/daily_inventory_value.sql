-- Per day, stock value and back-order liability at closing prices.
, final AS (
    SELECT close_date, CAST(COUNT(*) AS BIGINT) AS n_variants,
           CAST(COUNT(*) FILTER (WHERE Variant_Price IS NULL) AS BIGINT) AS n_unpriced,
           CAST(SUM(Variant_Qty * Variant_Price) FILTER (WHERE Variant_Qty > 0 AND Variant_Price IS NOT NULL) AS DECIMAL(38,4)) AS stock_value,
           CAST(SUM(Variant_Qty * Variant_Price) FILTER (WHERE Variant_Qty < 0 AND Variant_Price IS NOT NULL) AS DECIMAL(38,4)) AS liability
    FROM daily GROUP BY close_date)
SELECT * FROM final
