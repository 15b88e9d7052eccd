-- Gaps of more than 24 hours between consecutive runs.
WITH s AS (
    SELECT Snapshot_Timestamp AS gap_end, lag(Snapshot_Timestamp) OVER (ORDER BY Snapshot_Timestamp) AS gap_start
    FROM (SELECT DISTINCT Snapshot_Timestamp FROM stock_history WHERE Snapshot_Timestamp IS NOT NULL))
SELECT gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS DOUBLE) / 3600.0 AS gap_hours
FROM s WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 86400
