-- Variants added or removed between consecutive runs.
, sched AS (
    SELECT Snapshot_Timestamp, lag(Snapshot_Timestamp) OVER (ORDER BY Snapshot_Timestamp) AS prev_stamp
    FROM (SELECT DISTINCT Snapshot_Timestamp FROM stock_history WHERE Snapshot_Timestamp IS NOT NULL)),
pres AS (SELECT DISTINCT Product_ID, Variant_Title, Snapshot_Timestamp FROM collapsed)
SELECT s.Snapshot_Timestamp, p.Product_ID, p.Variant_Title, 'added' AS change
FROM sched s JOIN pres p ON p.Snapshot_Timestamp = s.Snapshot_Timestamp
WHERE s.prev_stamp IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM pres q WHERE q.Product_ID = p.Product_ID AND q.Variant_Title = p.Variant_Title AND q.Snapshot_Timestamp = s.prev_stamp)
UNION ALL
SELECT s.Snapshot_Timestamp, p.Product_ID, p.Variant_Title, 'removed'
FROM sched s JOIN pres p ON p.Snapshot_Timestamp = s.prev_stamp
WHERE NOT EXISTS (
    SELECT 1 FROM pres q WHERE q.Product_ID = p.Product_ID AND q.Variant_Title = p.Variant_Title AND q.Snapshot_Timestamp = s.Snapshot_Timestamp)
