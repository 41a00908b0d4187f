-- needs: monthly_periodic_accumulating_stock_market, monthly_periodic_asset_portfolio
WITH a AS (
  SELECT *, CAST(date + INTERVAL 1 DAY AS DATE) AS s FROM monthly_periodic_accumulating_stock_market
),
g AS (
  SELECT *, s BETWEEN DATE '2023-06-01' AND DATE '2023-10-01' AS in_gap FROM a
  WHERE s BETWEEN DATE '2023-06-01' AND DATE '2023-10-01'
     OR s <= (SELECT max(month_start) FROM monthly_periodic_asset_portfolio)
)
SELECT g.account_name, g.underlying_product_name, g.s AS month_start,
       CAST(coalesce(p.end_balance_amount_pounds, 0) AS DECIMAL(18,2)) AS value_pounds,
       CAST(coalesce(p.end_balance_amount_euros, 0) AS DECIMAL(18,2)) AS value_euros,
       g.end_balance_amount_pounds AS invested_pounds, g.end_balance_amount_euros AS invested_euros,
       g.is_physical, g.is_archived, g.account_type_name, g.father_account_name, g.father_account_type_name,
       g.father_account_is_physical, g.father_account_is_archived, g.account_family, g.account_category,
       g.investment_fund_type, g.account_currency, g.company_name, g.company_webpage, g.company_country,
       g.pension_plan, g.fixed_yield
FROM g LEFT JOIN monthly_periodic_asset_portfolio p
  ON p.account_name = g.account_name
 AND p.month_start = CASE WHEN g.in_gap THEN DATE '2023-05-01' ELSE g.s END
