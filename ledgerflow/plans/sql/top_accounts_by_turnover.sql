SELECT month, CAST(rank AS INTEGER) AS rank, account_rk, turnover_rub FROM (
  SELECT month, account_rk, turnover_rub,
         row_number() OVER (PARTITION BY month ORDER BY turnover_rub DESC, account_rk ASC) AS rank
  FROM (SELECT date_trunc('month', on_date)::DATE AS month, account_rk,
               CAST(SUM(debet_amount_rub + credit_amount_rub) AS DECIMAL(23,8)) AS turnover_rub
        FROM turnover_mart GROUP BY 1, 2))
WHERE rank <= 10
