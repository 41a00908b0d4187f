-- needs: gl_monthly_periodic_snapshot, account_dimension
WITH m AS (
  SELECT CAST(date_trunc('month', max(date)) AS DATE) AS month_start
  FROM gl_monthly_periodic_snapshot WHERE ledger_book_name = 'Asset Accounting'
),
t AS (
  SELECT d.account_currency, d.company_name, d.company_type, d.company_webpage, d.company_country,
         sum(s.end_balance_amount_euros) AS t
  FROM gl_monthly_periodic_snapshot s JOIN account_dimension d ON d.account_id = s.account_id, m
  WHERE s.ledger_book_name = 'Asset Accounting' AND d.company_name IS NOT NULL
    AND CAST(date_trunc('month', s.date) AS DATE) = m.month_start
  GROUP BY ALL
)
SELECT m.month_start, t.account_currency, t.company_name, t.company_type, t.company_webpage, t.company_country, b.value
FROM t CROSS JOIN m
LEFT JOIN mm_presentation_ranges b ON b.min_val <= t.t AND t.t < b.max_val
