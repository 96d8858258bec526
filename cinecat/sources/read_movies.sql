-- Records of the newest movie snapshot file (the file read when no path is given), in array order.
WITH newest AS (
  SELECT body FROM snapshot_files
  WHERE regexp_full_match(name, 'movies_[0-9]+_items_[0-9]{8}_[0-9]{6}\.json')
  ORDER BY modified DESC, name DESC
  LIMIT 1
),
elements AS (
  SELECT unnest(json_extract(body, '$[*]')) AS e, generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS seq
  FROM newest
)
SELECT seq::BIGINT AS seq,
       json_extract_string(e, '$.title') AS title,
       json_extract_string(e, '$.english_title') AS english_title,
       CAST(json_extract(e, '$.genres') AS VARCHAR[]) AS genres,
       json_extract_string(e, '$.release_date') AS release_date,
       json_extract_string(e, '$.year') AS year,
       json_extract_string(e, '$.rating') AS rating,
       CAST(json_extract(e, '$.actors') AS VARCHAR[]) AS actors,
       CAST(json_extract(e, '$.directors') AS VARCHAR[]) AS directors,
       CAST(json_extract(e, '$.countries') AS VARCHAR[]) AS countries,
       json_extract_string(e, '$.duration') AS duration,
       json_extract_string(e, '$.summary') AS summary,
       json_extract_string(e, '$.source') AS source,
       json_extract_string(e, '$.url') AS url,
       json_extract_string(e, '$.crawl_time') AS crawl_time
FROM elements
