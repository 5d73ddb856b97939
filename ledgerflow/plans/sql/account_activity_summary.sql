SELECT account_rk, SUM(is_debit) AS n_debit, SUM(1 - is_debit) AS n_credit, MIN(oper_date) AS first_date,
       MAX(oper_date) AS last_date, COUNT(DISTINCT other) AS n_counterparties
FROM (
  SELECT debet_account_rk AS account_rk, credit_account_rk AS other, 1 AS is_debit, oper_date FROM ft_posting_f
  WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT credit_account_rk, debet_account_rk, 0, oper_date FROM ft_posting_f
  WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31')
GROUP BY account_rk
