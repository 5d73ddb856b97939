SELECT b.on_date, b.account_rk, b.currency_rk, CAST(CAST(b.balance_out AS DECIMAL(18,2)) AS DECIMAL(23,8)) AS balance_out,
       CAST(CASE WHEN b.currency_rk IN (SELECT currency_rk FROM cur WHERE currency_code IN ('643', '810'))
                 THEN CAST(b.balance_out AS DECIMAL(18,2))
                 ELSE ROUND(CAST(CAST(b.balance_out AS DECIMAL(18,2)) AS DECIMAL(23,8)) * r.rate, 8) END AS DECIMAL(23,8)) AS balance_out_rub
FROM bal b LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = DATE '2017-12-31'
WHERE b.on_date = DATE '2017-12-31'
