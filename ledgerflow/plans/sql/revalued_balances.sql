SELECT b.on_date, b.account_rk, b.balance_out, b.balance_out_rub AS book_rub,
       CAST(ROUND(b.balance_out * r.rate, 8) AS DECIMAL(23,8)) AS revalued_rub,
       CAST(ROUND(b.balance_out * r.rate, 8) - b.balance_out_rub AS DECIMAL(23,8)) AS revaluation
FROM balance_mart b LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date
WHERE b.currency_code NOT IN ('643', '810')
