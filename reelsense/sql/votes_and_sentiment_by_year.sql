-- uses: warehouse_prelude
SELECT y.year, s.sentiment, v.average_vote, coalesce(v.rated_films, 0) AS rated_films
FROM (SELECT DISTINCT year FROM dim_dates) y
LEFT JOIN year_sentiment s ON s.year = y.year
LEFT JOIN (
    SELECT year(strptime(release_date, '%Y-%m-%d')) AS year, avg(vote_average) AS average_vote, count(*) AS rated_films
    FROM movies
    WHERE vote_average IS NOT NULL AND vote_count <> 0 AND NOT regexp_full_match(release_date, '\s*')
    GROUP BY 1) v ON v.year = y.year
