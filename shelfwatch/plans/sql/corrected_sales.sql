-- Sales per rename chain from the last readable quantity of each snapshot.
WITH renamed AS (<<variant_rename_links>>),
report AS (<<inventory_changes>>),
listed AS (
    SELECT h.Product_ID, r.root_title, h.Variant_Title, h.Snapshot_Timestamp,
           arg_max(h.Variant_Qty, h.row_seq) FILTER (WHERE h.Variant_Qty IS NOT NULL) AS qty
    FROM stock_history h JOIN renamed r ON r.Product_ID = h.Product_ID AND r.Variant_Title = h.Variant_Title
    GROUP BY ALL),
changes AS (
    SELECT Product_ID, root_title,
           qty - lag(qty) OVER (PARTITION BY Product_ID, root_title ORDER BY Snapshot_Timestamp) AS change
    FROM listed WHERE qty IS NOT NULL),
moved AS (
    SELECT Product_ID, root_title, SUM(greatest(-change, 0)) AS sold, SUM(greatest(change, 0)) AS added
    FROM changes WHERE change IS NOT NULL GROUP BY ALL),
latest AS (
    SELECT Product_ID, root_title, arg_max(Variant_Title, Snapshot_Timestamp) AS Variant_Title,
           arg_max(qty, Snapshot_Timestamp) FILTER (WHERE qty IS NOT NULL) AS Variant_Qty
    FROM listed GROUP BY ALL),
reported AS (
    SELECT r.Product_ID, r.root_title, SUM(t.Total_Sales) AS sold, SUM(t.Total_Added) AS added
    FROM renamed r JOIN report t ON t.Product_ID = r.Product_ID AND t.Variant_Title = r.Variant_Title
    GROUP BY ALL)
SELECT l.Product_ID, l.root_title, l.Variant_Title,
       CAST(COALESCE(m.sold, 0) AS BIGINT) AS Total_Sales, CAST(COALESCE(m.added, 0) AS BIGINT) AS Total_Added,
       l.Variant_Qty, CAST(p.sold AS BIGINT) AS reported_sales, CAST(p.added AS BIGINT) AS reported_added
FROM latest l
JOIN reported p USING (Product_ID, root_title)
LEFT JOIN moved m USING (Product_ID, root_title)
