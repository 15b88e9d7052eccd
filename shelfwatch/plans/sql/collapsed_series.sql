-- Shared prefix: key-complete rows collapsed to one row per variant and stamp.
-- Quantities are summed (all-null gives 0); other columns keep their last
-- non-null value by row_seq.
WITH RECURSIVE keyed AS (
    SELECT * FROM stock_history
    WHERE Product_ID IS NOT NULL AND Variant_Title IS NOT NULL
      AND Variant_Title <> '' AND Snapshot_Timestamp IS NOT NULL
),
collapsed AS (
    SELECT Product_ID, Variant_Title, Snapshot_Timestamp,
           CAST(COALESCE(SUM(Variant_Qty), 0) AS BIGINT) AS Variant_Qty,
           arg_max(Variant_Price, row_seq) FILTER (WHERE Variant_Price IS NOT NULL) AS Variant_Price,
           arg_max(Product_Handle, row_seq) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
           arg_max(Product_Title_HE, row_seq) FILTER (WHERE Product_Title_HE IS NOT NULL) AS Product_Title_HE,
           arg_max(Product_Available, row_seq) FILTER (WHERE Product_Available IS NOT NULL) AS Product_Available,
           arg_max(Variant_Available, row_seq) FILTER (WHERE Variant_Available IS NOT NULL) AS Variant_Available,
           arg_max(Tags_List, row_seq) FILTER (WHERE Tags_List IS NOT NULL) AS Tags_List,
           CAST(COUNT(*) AS BIGINT) AS n_rows
    FROM keyed
    GROUP BY Product_ID, Variant_Title, Snapshot_Timestamp
),
moves AS (
    SELECT *,
           lag(Snapshot_Timestamp) OVER w AS prev_timestamp,
           lag(Variant_Qty) OVER w AS prev_qty,
           Variant_Qty - lag(Variant_Qty) OVER w AS qty_change
    FROM collapsed
    WINDOW w AS (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp)
),
daily AS (
    SELECT Product_ID, Variant_Title, CAST(Snapshot_Timestamp AS DATE) AS close_date,
           max(Snapshot_Timestamp) AS Snapshot_Timestamp,
           arg_max(Variant_Qty, Snapshot_Timestamp) AS Variant_Qty,
           arg_max(Variant_Price, Snapshot_Timestamp) FILTER (WHERE Variant_Price IS NOT NULL) AS Variant_Price,
           arg_max(Product_Handle, Snapshot_Timestamp) FILTER (WHERE Product_Handle IS NOT NULL) AS Product_Handle,
           arg_max(Product_Title_HE, Snapshot_Timestamp) FILTER (WHERE Product_Title_HE IS NOT NULL) AS Product_Title_HE,
           arg_max(Product_Available, Snapshot_Timestamp) FILTER (WHERE Product_Available IS NOT NULL) AS Product_Available,
           arg_max(Variant_Available, Snapshot_Timestamp) FILTER (WHERE Variant_Available IS NOT NULL) AS Variant_Available
    FROM collapsed
    GROUP BY 1, 2, 3
),
daily_sales AS (
    SELECT *,
           CAST(COALESCE(Variant_Qty - lag(Variant_Qty) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY close_date), 0) AS BIGINT) AS qty_change,
           CAST(greatest(-COALESCE(Variant_Qty - lag(Variant_Qty) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY close_date), 0), 0) AS BIGINT) AS qty_sold,
           strftime(close_date, '%A') AS Weekday,
           strftime(close_date, '%B') AS Month
    FROM daily
)
