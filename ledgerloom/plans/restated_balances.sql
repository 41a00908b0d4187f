-- needs: ledger_legs
WITH ranked AS (
  SELECT transaction_id, row_number() OVER (ORDER BY transaction_id) AS r, count(*) OVER () AS n FROM transactions
), cut AS (SELECT min(transaction_id) AS k FROM ranked WHERE 10 * r >= 9 * n),
moved AS (
  SELECT account_id, last_day(transaction_date) AS month_end, count(*) FILTER (transaction_id > k) AS late_legs,
         coalesce(sum(signed) FILTER (transaction_id <= k), 0) AS before, coalesce(sum(signed), 0) AS now
  FROM ledger_legs, cut
  WHERE transaction_date < (SELECT date_trunc('month', max(transaction_date)) FROM transactions, cut WHERE transaction_id <= k)
  GROUP BY 1, 2
)
SELECT account_id, month_end, late_legs, before AS previous_movement, now AS current_movement,
       sum(now - before) OVER (PARTITION BY account_id ORDER BY month_end) AS balance_change
FROM moved WHERE late_legs > 0
