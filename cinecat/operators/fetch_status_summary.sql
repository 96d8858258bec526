-- Per host and status: pages, distinct URLs and pages with empty or missing bodies.
WITH p AS (SELECT DISTINCT page_id, url, fetched_at, status, html IS NOT NULL AND status = 200 AS ok, coalesce(html = '', true) AS empty_body FROM fetched_pages)
SELECT CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(url, '://([^/?]*)', 1) END AS host,
       status, count(*)::BIGINT AS pages, count(DISTINCT url)::BIGINT AS urls,
       count(*) FILTER (WHERE empty_body)::BIGINT AS empty_bodies
FROM p GROUP BY 1, 2
