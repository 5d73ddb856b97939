SELECT on_date, account_rk, CAST(SUM(deb) AS DECIMAL(23,8)) AS debet_amount, CAST(SUM(cre) AS DECIMAL(23,8)) AS credit_amount
FROM (
  SELECT oper_date AS on_date, debet_account_rk AS account_rk, COALESCE(CAST(debet_amount AS DECIMAL(18,2)), 0) AS deb, 0 AS cre FROM ft_posting_f
  UNION ALL
  SELECT oper_date, credit_account_rk, 0, COALESCE(CAST(credit_amount AS DECIMAL(18,2)), 0) FROM ft_posting_f)
GROUP BY 1, 2
