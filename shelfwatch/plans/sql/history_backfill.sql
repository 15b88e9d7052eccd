-- History with tags taken from the product's next snapshot that has them.
WITH known AS (
    SELECT Product_ID, Snapshot_Timestamp, arg_min(Tags, row_seq) AS next_tags
    FROM stock_history WHERE Tags IS NOT NULL AND Product_ID IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT h.* REPLACE (COALESCE(h.Tags, k.next_tags) AS Tags),
           h.Published_At AT TIME ZONE 'Asia/Jerusalem' AS local_time
    FROM stock_history h
    ASOF LEFT JOIN known k ON h.Product_ID = k.Product_ID AND h.Snapshot_Timestamp < k.Snapshot_Timestamp)
SELECT * EXCLUDE (local_time) REPLACE (
    COALESCE(Tags_List, CASE WHEN Tags IS NULL THEN [] ELSE list_transform(
        string_split(Tags, ','), lambda part: regexp_replace(part, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) END) AS Tags_List,
    COALESCE(Published_Date, CAST(local_time AS DATE)) AS Published_Date,
    COALESCE(Published_Time, strftime(local_time, '%H:%M:%S')) AS Published_Time)
FROM filled
