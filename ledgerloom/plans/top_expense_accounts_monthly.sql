-- needs: monthly_periodic_expenses
SELECT date, CAST(rank AS INTEGER) AS rank, account_name, father_account_name, end_balance_amount_pounds
FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY end_balance_amount_pounds DESC, account_name) AS rank
  FROM monthly_periodic_expenses WHERE end_balance_amount_pounds IS NOT NULL
) WHERE rank <= 5
