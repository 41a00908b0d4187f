WITH e AS (
  SELECT date, quote_currency, exchange_rate, CAST(creation_date AS TIMESTAMP) AS created
  FROM exchange_rates WHERE base_currency = 'EUR' AND source = 'ECB API'
),
g AS (
  SELECT date, quote_currency, count(*) AS rows, count(DISTINCT exchange_rate) AS distinct_rates,
         min(created) AS first_created, max(created) AS last_created
  FROM e GROUP BY 1, 2 HAVING count(*) > 1
),
firsts AS (
  SELECT date, quote_currency, exchange_rate AS first_rate FROM e
  QUALIFY row_number() OVER (PARTITION BY date, quote_currency ORDER BY created, exchange_rate NULLS FIRST) = 1
),
finals AS (
  SELECT date, quote_currency, exchange_rate AS final_rate FROM e
  QUALIFY row_number() OVER (PARTITION BY date, quote_currency ORDER BY created DESC, exchange_rate DESC NULLS LAST) = 1
)
SELECT g.date, g.quote_currency, g.rows, g.distinct_rates, f.first_rate, l.final_rate, g.first_created, g.last_created,
       CAST(l.final_rate - f.first_rate AS DECIMAL(13,6)) AS change
FROM g JOIN firsts f USING (date, quote_currency) JOIN finals l USING (date, quote_currency)
