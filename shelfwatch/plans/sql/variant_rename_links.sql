-- Rename chains within a product.
, spans AS (SELECT Product_ID, Variant_Title, min(Snapshot_Timestamp) AS first_seen, max(Snapshot_Timestamp) AS last_seen FROM collapsed GROUP BY 1, 2),
pr AS (SELECT Product_ID, Snapshot_Timestamp, lead(Snapshot_Timestamp) OVER (PARTITION BY Product_ID ORDER BY Snapshot_Timestamp) AS next_run
       FROM (SELECT DISTINCT Product_ID, Snapshot_Timestamp FROM collapsed)),
ends AS (SELECT Product_ID, last_seen AS s, COUNT(*) AS n, any_value(Variant_Title) AS t FROM spans GROUP BY 1, 2),
starts AS (SELECT Product_ID, first_seen AS s, COUNT(*) AS n, any_value(Variant_Title) AS t FROM spans GROUP BY 1, 2),
links AS (
    SELECT e.Product_ID, e.t AS from_title, st.t AS to_title
    FROM ends e JOIN pr ON pr.Product_ID = e.Product_ID AND pr.Snapshot_Timestamp = e.s
    JOIN starts st ON st.Product_ID = e.Product_ID AND st.s = pr.next_run
    WHERE e.n = 1 AND st.n = 1),
chain AS (
    SELECT sp.Product_ID, sp.Variant_Title, sp.Variant_Title AS root_title, 1 AS chain_pos FROM spans sp
    WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.Product_ID = sp.Product_ID AND l.to_title = sp.Variant_Title)
    UNION ALL
    SELECT c.Product_ID, l.to_title, c.root_title, c.chain_pos + 1 FROM chain c
    JOIN links l ON l.Product_ID = c.Product_ID AND l.from_title = c.Variant_Title)
SELECT Product_ID, Variant_Title, root_title, CAST(chain_pos AS INTEGER) AS chain_pos FROM chain
