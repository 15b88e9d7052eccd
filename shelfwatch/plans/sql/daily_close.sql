-- Closing values per variant and day.
, final AS (SELECT * FROM daily)
SELECT * FROM final
