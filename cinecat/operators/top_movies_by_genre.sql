-- The five best-rated 科幻 records; unrated count as 0.
WITH c AS (
  SELECT snapshot, seq, title, rating, coalesce(CASE WHEN regexp_full_match(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '[0-9]+(\.[0-9]+)?') THEN CAST(trim(rating, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS DOUBLE) END, 0.0) AS v
  FROM (SELECT DISTINCT snapshot, seq, title, rating, genres FROM movie_records) r
  WHERE list_contains(genres, '科幻')
)
SELECT rank, snapshot, seq, title, rating FROM (
  SELECT *, row_number() OVER (ORDER BY v DESC, snapshot, seq)::INTEGER AS rank FROM c
) t WHERE rank <= 5
