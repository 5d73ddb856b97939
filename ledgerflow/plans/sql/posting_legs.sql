SELECT oper_date, debet_account_rk AS account_rk, 'D' AS side, debet_amount AS amount, src_file, src_line FROM ft_posting_f
UNION ALL
SELECT oper_date, credit_account_rk, 'C', credit_amount, src_file, src_line FROM ft_posting_f
