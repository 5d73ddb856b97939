SELECT account_rk, MIN(on_date) FILTER (WHERE balance_out < 0) AS first_negative_date,
       CAST(COUNT(*) FILTER (WHERE balance_out < 0) AS INTEGER) AS n_negative_days, MIN(balance_out) AS min_balance_out
FROM balance_mart GROUP BY account_rk HAVING COUNT(*) FILTER (WHERE balance_out < 0) > 0
