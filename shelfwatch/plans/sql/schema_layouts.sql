-- Distinct header lines among the used snapshot files.
WITH l AS (SELECT DISTINCT ON (file_path, landed_at) file_path, landed_at, file_text FROM snapshot_files),
n AS (
    SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS base,
           max(landed_at) OVER (PARTITION BY file_path) AS latest_landing
    FROM l),
u AS (
    SELECT *, CAST(try_strptime(regexp_extract(base, '^catalog_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d_%H-%M') AS TIMESTAMP) AS stamp
    FROM n
    WHERE regexp_full_match(base, 'catalog_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}\.csv') AND NOT contains(base, 'latest')
      AND landed_at = latest_landing),
h AS (
    SELECT regexp_extract(file_text, '^([^\n]*)', 1) AS header, stamp FROM u WHERE stamp IS NOT NULL),
f AS (
    SELECT header, stamp,
           list_transform(regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                              THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
    FROM h)
SELECT header, CAST(COUNT(*) AS BIGINT) AS n_files, min(stamp) AS first_stamp, max(stamp) AS last_stamp,
       CAST(len(any_value(names)) AS INTEGER) AS n_columns,
       len(list_intersect(any_value(names), ['Product_Page', 'Product_Handle', 'Product_Title_HE', 'Product_ID',
           'Product_Available', 'Price_Max', 'Price_Min', 'Published_At', 'Tags', 'Variant_Title', 'Variant_Available',
           'Variant_Qty', 'Variant_Price', 'Variant_Currency', 'Published_Date', 'Published_Time', 'Tags_List'])) = 17 AS has_all
FROM f GROUP BY header
