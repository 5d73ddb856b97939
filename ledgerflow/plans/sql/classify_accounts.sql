SELECT account_rk, data_actual_date, substr(account_number, 1, 5) AS ledger_account,
       currency_code IN ('643', '810') AS is_rub,
       CAST(CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS INTEGER) AS sign
FROM acc
