-- needs: gbp_ecb_exchange_rates, usd_ecb_exchange_rates
WITH quotes AS (
  SELECT 'GBP' AS cur, * FROM gbp_ecb_exchange_rates
  UNION ALL
  SELECT 'USD' AS cur, * FROM usd_ecb_exchange_rates
),
kept AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY date, cur ORDER BY creation_date DESC, exchange_rate DESC NULLS LAST) = 1
),
quoted AS (
  SELECT date,
         max(CASE WHEN cur = 'GBP' THEN exchange_rate END) AS gbp,
         max(CASE WHEN cur = 'USD' THEN exchange_rate END) AS usd,
         max(CASE WHEN cur = 'GBP' THEN creation_date END) AS gbp_created,
         max(CASE WHEN cur = 'USD' THEN creation_date END) AS usd_created
  FROM kept GROUP BY date
),
days AS (
  SELECT CAST(unnest(generate_series(lo, CAST(hi + INTERVAL 1 YEAR AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM quoted)
)
SELECT d.date,
       q.gbp AS ratio_to_gbp,
       q.usd AS ratio_to_dollar,
       CASE WHEN q.date = d.date THEN 'ECB' ELSE 'Estimation' END AS source,
       CASE WHEN q.date = d.date THEN
              CASE WHEN q.gbp_created IS NULL OR q.usd_created IS NULL THEN NULL
                   ELSE least(q.gbp_created, q.usd_created) END
            ELSE RUN_TS END AS extraction_date
FROM days d ASOF LEFT JOIN quoted q ON d.date >= q.date
