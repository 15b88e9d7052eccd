-- Maximal runs of stamps with stock at or below zero.
, flagged AS (
    SELECT *, Variant_Qty <= 0 AS is_out,
           lead(Snapshot_Timestamp) OVER w AS next_stamp,
           COALESCE(lag(Variant_Qty <= 0) OVER w, false) AS was_out
    FROM collapsed WINDOW w AS (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp)),
numbered AS (
    SELECT *, SUM(CASE WHEN is_out AND NOT was_out THEN 1 ELSE 0 END)
              OVER (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp ROWS UNBOUNDED PRECEDING) AS run_id
    FROM flagged)
SELECT Product_ID, Variant_Title, min(Snapshot_Timestamp) AS out_from, arg_max_null(next_stamp, Snapshot_Timestamp) AS back_at,
       CAST(COUNT(*) AS BIGINT) AS n_snapshots, min(Variant_Qty) AS min_qty
FROM numbered WHERE is_out GROUP BY Product_ID, Variant_Title, run_id
