-- uses: warehouse_prelude
stats AS (
    SELECT count(*) AS n, stddev_samp(CAST(sentiment AS DOUBLE)) AS h,
           CAST(min(sentiment) AS DOUBLE) AS lo, CAST(max(sentiment) AS DOUBLE) AS hi
    FROM film_sentiment
),
grid AS (
    SELECT CAST(i AS INTEGER) AS point, (lo - (hi - lo) / 2.0) + i * ((hi - lo) * 2.0 / 999) AS x, n, h
    FROM stats, range(0, 1000) t(i)
    WHERE h IS NOT NULL AND h > 0
)
SELECT g.point, g.x,
       sum(exp(-((g.x - s.sentiment) / g.h) * ((g.x - s.sentiment) / g.h) / 2.0)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g, film_sentiment s
GROUP BY g.point, g.x, g.n, g.h
