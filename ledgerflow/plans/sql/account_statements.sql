, entries AS (
  SELECT oper_date AS on_date, src_file, src_line, 'debit' AS side, debet_account_rk AS account_rk, credit_account_rk AS counterparty_rk,
         COALESCE(CAST(debet_amount AS DECIMAL(18,2)), 0) AS amount, 1 AS effect FROM ft_posting_f
  UNION ALL
  SELECT oper_date, src_file, src_line, 'credit', credit_account_rk, debet_account_rk,
         COALESCE(CAST(credit_amount AS DECIMAL(18,2)), 0), -1 FROM ft_posting_f)
SELECT e.account_rk, row_number() OVER w AS entry_no, e.on_date, e.side, e.counterparty_rk, CAST(e.amount AS DECIMAL(23,8)) AS amount,
       CAST(o.open_amt + SUM(CASE c.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END * e.effect * e.amount) OVER w AS DECIMAL(23,8)) AS balance_after
FROM entries e JOIN cal c ON c.on_date = e.on_date AND c.account_rk = e.account_rk
JOIN opening o ON o.account_rk = e.account_rk
WINDOW w AS (PARTITION BY e.account_rk ORDER BY e.on_date, e.src_file, e.src_line, e.side DESC, e.counterparty_rk, e.amount
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
