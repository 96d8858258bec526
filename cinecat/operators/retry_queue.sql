-- URLs with a retryable failure and no success ever, with their latest attempt.
WITH p AS (SELECT DISTINCT page_id, url, fetched_at, status, html IS NOT NULL AND status = 200 AS ok, coalesce(html = '', true) AS empty_body FROM fetched_pages),
per_url AS (
  SELECT url,
         count(*) FILTER (WHERE status IN (408, 429, 500, 502, 503, 504, 522, 524))::BIGINT AS failures,
         bool_or(ok) AS succeeded,
         arg_max(status, struct_pack(t := fetched_at, i := page_id)) AS last_status,
         max(fetched_at) AS last_fetched_at
  FROM p GROUP BY url
)
SELECT url, failures, last_status, last_fetched_at FROM per_url WHERE failures > 0 AND NOT succeeded
