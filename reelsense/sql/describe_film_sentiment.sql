-- uses: warehouse_prelude
SELECT CAST(count(sentiment) AS BIGINT) AS n, CAST(avg(sentiment) AS DOUBLE) AS mean,
       CAST(stddev_samp(sentiment) AS DOUBLE) AS std, CAST(min(sentiment) AS BIGINT) AS min_value,
       CAST(quantile_cont(sentiment, 0.25) AS DOUBLE) AS q25,
       CAST(quantile_cont(sentiment, 0.5) AS DOUBLE) AS q50,
       CAST(quantile_cont(sentiment, 0.75) AS DOUBLE) AS q75,
       CAST(max(sentiment) AS BIGINT) AS max_value
FROM film_sentiment
