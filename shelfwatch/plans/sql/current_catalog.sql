-- Every row of the latest run.
SELECT * FROM stock_history WHERE Snapshot_Timestamp = (SELECT max(Snapshot_Timestamp) FROM stock_history)
