WITH e AS (SELECT * FROM exchange_rates WHERE base_currency = 'EUR' AND source = 'ECB API')
SELECT date, quote_currency,
       first(exchange_rate ORDER BY creation_date DESC, exchange_rate DESC NULLS LAST) AS exchange_rate,
       CAST(max(creation_date) AS TIMESTAMP) AS creation_date, count(*) AS rows_seen
FROM e GROUP BY 1, 2
