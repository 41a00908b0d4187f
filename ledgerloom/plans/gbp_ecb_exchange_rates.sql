SELECT CAST(creation_date AS TIMESTAMP) AS creation_date, exchange_rate, date
FROM exchange_rates
WHERE base_currency = 'EUR' AND quote_currency = 'GBP' AND source = 'ECB API'
