, pl AS (
  SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount FROM ft_posting_f
  UNION ALL
  SELECT oper_date, credit_account_rk, 'C', credit_amount FROM ft_posting_f)
SELECT pl.oper_date, pl.account_rk, pl.side, pl.amount, a.account_number, a.char_type, a.currency_code,
       substr(a.account_number, 1, 5) AS ledger_account
FROM pl JOIN acc a ON a.account_rk = pl.account_rk AND a.data_actual_date <= pl.oper_date AND pl.oper_date <= a.data_actual_end_date
