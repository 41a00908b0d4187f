WITH leg AS (
  SELECT l.transaction_id, transaction_date AS d, account_id, upper(entry_type_name) AS kind, amount
  FROM ledger_entries l JOIN transactions USING (transaction_id) JOIN entry_types USING (entry_type_id)
), payment AS (
  SELECT c.account_id AS payer, r.account_id AS receiver, c.d, r.amount
  FROM (SELECT DISTINCT transaction_id, d, account_id FROM leg WHERE kind = 'CREDIT') c
  JOIN (SELECT transaction_id, d, account_id, coalesce(sum(amount), 0) AS amount FROM leg WHERE kind = 'DEBIT' GROUP BY 1, 2, 3) r
    ON r.transaction_id = c.transaction_id AND r.d = c.d AND r.account_id <> c.account_id
), single AS (
  SELECT payer, receiver, 12 * year(d) + month(d) AS m, min(d) AS d, min(amount) AS amount
  FROM payment GROUP BY 1, 2, 3 HAVING count(*) = 1
), run AS (SELECT *, m - row_number() OVER (PARTITION BY payer, receiver ORDER BY m) AS run FROM single)
SELECT payer AS from_account_id, receiver AS to_account_id, min(d) AS first_date, max(d) AS last_date, count(*) AS payments,
       min(amount) AS lowest_amount, max(amount) AS highest_amount, sum(amount) AS total_amount,
       max(m) >= (SELECT 12 * year(max(transaction_date)) + month(max(transaction_date)) FROM transactions) - 1 AS still_running
FROM run GROUP BY payer, receiver, run HAVING count(*) >= 6
