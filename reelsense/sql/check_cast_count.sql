-- uses: warehouse_prelude
SELECT 'check_cast_count' AS check_name, e AS expected, a AS actual, e = a AS passed
FROM (SELECT count(c.nconst) AS e
      FROM staged_credits c JOIN staged_people p ON c.nconst = p.nconst
      JOIN staged_movies m ON m.id_imdb = c.tconst
      WHERE m.release_date IS NOT NULL AND c.category IN ('actor', 'actress')),
     (SELECT count(cast_id) AS a FROM dim_cast)
