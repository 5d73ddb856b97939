SELECT on_date, CAST(SUM(debet_amount_rub) AS DECIMAL(23,8)) AS debet_rub, CAST(SUM(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub,
       CAST(SUM(debet_amount_rub) - SUM(credit_amount_rub) AS DECIMAL(23,8)) AS difference, COUNT(*) AS n_accounts
FROM turnover_mart GROUP BY on_date
