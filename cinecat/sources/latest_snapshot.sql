-- Records of the newest movie snapshot file in array order.
WITH newest AS (
  SELECT name, body FROM snapshot_files
  WHERE regexp_full_match(name, 'movies_[0-9]+_items_[0-9]{8}_[0-9]{6}\.json')
  ORDER BY modified DESC, name DESC
  LIMIT 1
),
elements AS (
  SELECT name, unnest(json_extract(body, '$[*]')) AS e, generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS seq
  FROM newest
)
SELECT name, seq::BIGINT AS seq,
       json_extract_string(e, '$.title') AS title,
       CAST(json_extract(e, '$.genres') AS VARCHAR[]) AS genres,
       json_extract_string(e, '$.rating') AS rating,
       json_extract_string(e, '$.year') AS year,
       json_extract_string(e, '$.release_date') AS release_date,
       json_extract_string(e, '$.source') AS source,
       json_extract_string(e, '$.url') AS url,
       json_extract_string(e, '$.crawl_time') AS crawl_time
FROM elements
