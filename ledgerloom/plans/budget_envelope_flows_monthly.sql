-- needs: journal_flows, monthly_movements
WITH envelope AS (
  SELECT DISTINCT account_name FROM accounts WHERE father_account_id IS NOT NULL
    AND account_name IN ('Envelope Holidays', 'Envelope Car', 'Envelope Gifts', 'Envelope Repairs', 'Envelope Health', 'Envelope Education', 'Envelope Emergency', 'Envelope Home')
), month AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(transaction_date)),
                                              date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM transactions
), moved AS (
  SELECT account_name, month_end,
         coalesce((SELECT sum(amount) FROM journal_flows f WHERE f.to_account_name = account_name AND last_day(f.transaction_date) = month_end), 0) AS i,
         coalesce((SELECT sum(amount) FROM journal_flows f WHERE f.from_account_name = account_name AND last_day(f.transaction_date) = month_end), 0) AS o,
         coalesce((SELECT sum(mv) FROM monthly_movements m WHERE m.account_name = envelope.account_name AND m.date <= month_end), 0) AS c
  FROM envelope, month
), opened AS (
  SELECT *, coalesce(lag(c) OVER (PARTITION BY account_name ORDER BY month_end), 0) AS b FROM moved
)
SELECT account_name, month_end, b AS opening_balance, i AS moved_in, o AS moved_out, c AS closing_balance, c - b - i + o AS unexplained
FROM opened
