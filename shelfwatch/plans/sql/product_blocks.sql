-- Embedded product objects of every fetched page, numbered in page order.
WITH m AS (
    SELECT run_at, url,
           regexp_extract_all(html, '(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);', 1) AS handles,
           regexp_extract_all(html, '(?s)aco_allProducts\.set\(`([^`]+)`\s*,\s*(\{.*?\})\);', 2) AS blocks
    FROM crawl_pages WHERE html IS NOT NULL)
SELECT run_at, url, CAST(i AS INTEGER) AS block_seq, handles[i] AS handle, blocks[i] AS block
FROM m, generate_series(1, len(handles)) AS g(i)
WHERE len(handles) > 0
