-- Price changes between a variant's priced stamps.
, priced AS (
    SELECT Product_ID, Variant_Title, Snapshot_Timestamp, Variant_Price AS new_price,
           lag(Variant_Price) OVER (PARTITION BY Product_ID, Variant_Title ORDER BY Snapshot_Timestamp) AS old_price
    FROM collapsed WHERE Variant_Price IS NOT NULL)
SELECT Product_ID, Variant_Title, Snapshot_Timestamp, old_price, new_price FROM priced
WHERE old_price IS NOT NULL AND old_price <> new_price
