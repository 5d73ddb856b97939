, pl AS (
  SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount, src_file, src_line FROM ft_posting_f
  WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT oper_date, credit_account_rk, 'C', credit_amount, src_file, src_line FROM ft_posting_f
  WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')
SELECT pl.*, CASE WHEN pl.account_rk IN (SELECT account_rk FROM acc) THEN 'outside_validity' ELSE 'unknown_account' END AS reason
FROM pl WHERE NOT EXISTS (
  SELECT 1 FROM acc a WHERE a.account_rk = pl.account_rk AND a.data_actual_date <= pl.oper_date AND pl.oper_date <= a.data_actual_end_date)
