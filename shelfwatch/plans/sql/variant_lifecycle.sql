-- First and last sighting per variant.
, final AS (
    SELECT Product_ID, Variant_Title, min(Snapshot_Timestamp) AS first_seen, max(Snapshot_Timestamp) AS last_seen,
           CAST(COUNT(*) AS BIGINT) AS n_snapshots, CAST(COUNT(DISTINCT CAST(Snapshot_Timestamp AS DATE)) AS BIGINT) AS n_days,
           max(Snapshot_Timestamp) = (SELECT max(Snapshot_Timestamp) FROM stock_history) AS in_latest
    FROM collapsed GROUP BY 1, 2)
SELECT * FROM final
