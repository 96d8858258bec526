-- Per movie snapshot file: whether the body is a JSON array of objects, and its length.
WITH c AS (
  SELECT path, body FROM snapshot_files
  WHERE regexp_full_match(name, 'movies_[0-9]+_items_[0-9]{8}_[0-9]{6}\.json')
),
checked AS (
  SELECT path,
         CASE WHEN NOT json_valid(body) THEN false
              WHEN json_type(body) <> 'ARRAY' THEN false
              ELSE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
         END AS ok,
         body
  FROM c
)
SELECT path, ok, CASE WHEN ok THEN json_array_length(body)::BIGINT END AS records FROM checked
