-- Last non-null attributes over daily closes.
, final AS (
    SELECT Product_ID, Variant_Title,
           arg_max(Product_Handle, close_date) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
           arg_max(Product_Title_HE, close_date) FILTER (WHERE Product_Title_HE IS NOT NULL) AS Product_Title_HE,
           arg_max(Product_Available, close_date) FILTER (WHERE Product_Available IS NOT NULL) AS Product_Available,
           arg_max(Variant_Available, close_date) FILTER (WHERE Variant_Available IS NOT NULL) AS Variant_Available
    FROM daily GROUP BY 1, 2)
SELECT * FROM final
