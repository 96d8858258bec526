-- Records listing 科幻 exactly.
SELECT snapshot, seq, title, rating, year, genres
FROM (SELECT DISTINCT snapshot, seq, title, rating, year, genres FROM movie_records) r
WHERE list_contains(genres, '科幻')
