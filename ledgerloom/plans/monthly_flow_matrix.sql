-- needs: journal_flows
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, from_account_name, to_account_name,
       count(*) AS flows, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total
FROM journal_flows GROUP BY 1, 2, 3
