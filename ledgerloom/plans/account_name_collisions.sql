SELECT account_id, account_name, upper(account_name) AS name_key,
       count(*) OVER (PARTITION BY upper(account_name)) AS group_size
FROM accounts
QUALIFY count(*) OVER (PARTITION BY upper(account_name)) >= 2
