-- Per crawl run: page counts by kind and outcome, and the fetch time span.
WITH p AS (
    SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
           html IS NOT NULL AND regexp_matches(html, '(?s)aco_allProducts\.set\(`[^`]+`\s*,\s*\{.*?\}\);') AS has_block
    FROM crawl_pages)
SELECT run_at, CAST(COUNT(*) AS BIGINT) AS n_pages,
       CAST(COUNT(*) FILTER (WHERE html IS NULL) AS BIGINT) AS n_failed,
       CAST(COUNT(*) FILTER (WHERE starts_with(path, '/collections/')) AS BIGINT) AS n_listing,
       CAST(COUNT(*) FILTER (WHERE starts_with(path, '/products/')) AS BIGINT) AS n_product,
       CAST(COUNT(*) FILTER (WHERE starts_with(path, '/products/') AND html IS NOT NULL AND NOT has_block) AS BIGINT) AS n_product_without_block,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM p GROUP BY run_at
