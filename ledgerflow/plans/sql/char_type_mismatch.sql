SELECT a.account_rk, a.data_actual_date, a.char_type, l.start_date AS ledger_start_date, l.characteristic
FROM acc a JOIN led l ON lpad(CAST(l.ledger_account AS VARCHAR), 5, '0') = substr(a.account_number, 1, 5)
 AND l.start_date <= a.data_actual_end_date AND (l.end_date IS NULL OR l.end_date >= a.data_actual_date)
WHERE l.characteristic IS NULL OR a.char_type <> l.characteristic
