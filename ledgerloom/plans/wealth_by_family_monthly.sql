-- needs: monthly_periodic_asset_portfolio
SELECT month_start, account_family,
       CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS pounds_total,
       CAST(sum(end_balance_amount_euros) AS DECIMAL(18,2)) AS euros_total,
       count(DISTINCT account_name) AS accounts
FROM monthly_periodic_asset_portfolio GROUP BY 1, 2
