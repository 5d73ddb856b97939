SELECT account_rk, data_actual_date, account_number, substr(account_number, 1, 5) AS prefix FROM acc
WHERE substr(account_number, 1, 5) NOT IN (SELECT lpad(CAST(ledger_account AS VARCHAR), 5, '0') FROM led)
