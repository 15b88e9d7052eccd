-- Rows priced outside the stated range.
SELECT Snapshot_Timestamp, row_seq, Product_ID, Variant_Title, Variant_Price, Price_Min, Price_Max FROM stock_history
WHERE Variant_Price IS NOT NULL AND Price_Min IS NOT NULL AND Price_Max IS NOT NULL
  AND (Variant_Price < Price_Min OR Variant_Price > Price_Max)
