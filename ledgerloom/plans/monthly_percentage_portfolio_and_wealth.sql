-- needs: gl_monthly_periodic_snapshot, account_dimension
WITH j AS (
  SELECT s.*, d.account_name, d.underlying_product_name, d.account_type_name, d.is_physical, d.is_archived, d.father_account_name, d.father_account_type_name, d.father_account_is_physical, d.father_account_is_archived, d.account_family, d.account_category, d.investment_fund_type, d.account_currency, d.company_name, d.company_type, d.company_webpage, d.company_country, d.pension_plan, d.fixed_yield
  FROM gl_monthly_periodic_snapshot s JOIN account_dimension d ON d.account_id = s.account_id
),
t AS (
  SELECT date,
         CAST(sum(end_balance_amount_pounds) AS DECIMAL(18,2)) AS g,
         CAST(sum(CASE WHEN account_family = 'Stock Market' THEN end_balance_amount_pounds END) AS DECIMAL(18,2)) AS p,
         CAST(sum(CASE WHEN account_family = 'Bank Account' THEN end_balance_amount_pounds END) AS DECIMAL(18,2)) AS b
  FROM j GROUP BY date
  HAVING count(*) FILTER (WHERE account_family = 'Stock Market') > 0
     AND count(*) FILTER (WHERE account_family = 'Bank Account') > 0
)
SELECT CAST(date_trunc('month', s.date) AS DATE) AS month_start, strftime(s.date, '%m') AS month_number, strftime(s.date, '%B') AS month_name, strftime(s.date, '%b') AS short_month_name, CAST(isoyear(s.date) AS VARCHAR) AS year, CAST(isoyear(s.date) AS VARCHAR) || strftime(s.date, '%m') AS yyyymm,
       s.account_name, s.underlying_product_name, s.account_type_name, s.is_physical, s.is_archived,
       s.father_account_name, s.father_account_type_name, s.father_account_is_physical, s.father_account_is_archived,
       s.account_family, s.account_category, s.investment_fund_type, s.account_currency, s.company_name,
       s.company_type, s.company_webpage, s.company_country, s.pension_plan, s.fixed_yield,
       s.end_balance_amount_pounds,
       CAST(s.end_balance_amount_pounds AS DOUBLE) / CAST(nullif(t.g, 0) AS DOUBLE) AS percentage_wealth_gross,
       CASE WHEN s.account_family = 'Stock Market'
            THEN CAST(s.end_balance_amount_pounds AS DOUBLE) / CAST(nullif(t.p, 0) AS DOUBLE) ELSE 0.0 END AS percentage_portfolio,
       t.g AS gross_wealth_pounds, t.p AS total_porfolio_pounds, t.b AS total_bank_accounts_and_equivalents
FROM j s JOIN t ON t.date = s.date
WHERE s.ledger_book_name = 'Asset Accounting' AND coalesce(s.account_family <> 'Debt', TRUE)
