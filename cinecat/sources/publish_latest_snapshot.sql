-- The newest movie snapshot file: path, name, element count when the body is a JSON array, size.
WITH newest AS (
  SELECT path, name, size, body FROM snapshot_files
  WHERE regexp_full_match(name, 'movies_[0-9]+_items_[0-9]{8}_[0-9]{6}\.json')
  ORDER BY modified DESC, name DESC
  LIMIT 1
)
SELECT path, name,
       CASE WHEN NOT json_valid(body) THEN NULL WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::BIGINT END AS records,
       size AS bytes
FROM newest
