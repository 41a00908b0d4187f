-- needs: euro_exchange_rates
SELECT v.product_name AS entity_name,
       CAST(date_trunc('month', v.date) AS DATE) AS first_day_of_month,
       CASE WHEN ap.product_currency = 'Euro'
            THEN CAST(round(CAST(v.value AS DECIMAL(38,2)) * r.ratio_to_gbp, 2) AS DECIMAL(18,2))
            ELSE v.value END AS value
FROM asset_valuations v
JOIN asset_products ap ON ap.product_name = v.product_name AND ap.product_family = 'Stock Market'
LEFT JOIN euro_exchange_rates r ON r.date = CAST(date_trunc('month', v.date) AS DATE)
