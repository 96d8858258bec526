-- Per URL with a successful fetch: the latest successful page and the number of fetches.
WITH p AS (SELECT DISTINCT page_id, url, fetched_at, status, html IS NOT NULL AND status = 200 AS ok, coalesce(html = '', true) AS empty_body FROM fetched_pages),
ranked AS (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM p WHERE ok
),
fetches AS (SELECT url, count(*)::BIGINT AS fetches FROM p GROUP BY url)
SELECT r.url, r.page_id, r.fetched_at, f.fetches FROM ranked r JOIN fetches f USING (url) WHERE rn = 1
