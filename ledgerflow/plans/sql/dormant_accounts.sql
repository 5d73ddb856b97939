SELECT account_rk, CAST(COUNT(*) AS INTEGER) AS days_valid FROM cal
WHERE account_rk NOT IN (SELECT account_rk FROM turnover_mart)
GROUP BY account_rk
