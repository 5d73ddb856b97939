-- Current rows of the keyed detail tables (latest loaded_at, then src_line, per key).
-- Shared prefix of the reference queries; each query appends its own CTEs.
WITH acc AS (
  SELECT * EXCLUDE (src_file, src_line, loaded_at) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY loaded_at DESC, src_line DESC) = 1),
rt AS (
  SELECT * EXCLUDE (src_file, src_line, loaded_at) FROM md_exchange_rate_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY loaded_at DESC, src_line DESC) = 1),
bal AS (
  SELECT * EXCLUDE (src_file, src_line, loaded_at) FROM ft_balance_f
  QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY loaded_at DESC, src_line DESC) = 1),
cur AS (
  SELECT * EXCLUDE (src_file, src_line, loaded_at) FROM md_currency_d
  QUALIFY row_number() OVER (PARTITION BY currency_rk, data_actual_date ORDER BY loaded_at DESC, src_line DESC) = 1),
led AS (
  SELECT * EXCLUDE (src_file, src_line, loaded_at) FROM md_ledger_account_s
  QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY loaded_at DESC, src_line DESC) = 1),
days AS (
  SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) t(d)),
legs AS (
  SELECT oper_date AS on_date, debet_account_rk AS account_rk,
         COALESCE(CAST(debet_amount AS DECIMAL(18,2)), 0) AS deb, CAST(0 AS DECIMAL(18,2)) AS cre
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  UNION ALL
  SELECT oper_date, credit_account_rk, CAST(0 AS DECIMAL(18,2)), COALESCE(CAST(credit_amount AS DECIMAL(18,2)), 0)
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'),
cal AS (
  SELECT d.on_date, a.account_rk, a.data_actual_date, a.account_number, a.char_type, a.currency_rk, a.currency_code
  FROM days d JOIN acc a ON a.data_actual_date <= d.on_date AND d.on_date <= a.data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY a.data_actual_date DESC) = 1),
rate_day AS (
  SELECT dd.on_date, rt.currency_rk, CAST(rt.reduced_cource AS DECIMAL(14,8)) AS rate
  FROM (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2017-12-31', DATE '2018-04-01', INTERVAL 1 DAY) t(d)) dd
  JOIN rt ON rt.data_actual_date <= dd.on_date AND (rt.data_actual_end_date IS NULL OR rt.data_actual_end_date >= dd.on_date)
  QUALIFY row_number() OVER (PARTITION BY dd.on_date, rt.currency_rk ORDER BY rt.data_actual_date DESC) = 1),
turn AS (
  SELECT c.on_date, c.account_rk, c.char_type,
         CAST(SUM(l.deb) AS DECIMAL(23,8)) AS deb, CAST(SUM(l.cre) AS DECIMAL(23,8)) AS cre,
         CASE WHEN c.currency_code IN ('643', '810') THEN CAST(1 AS DECIMAL(14,8)) ELSE MAX(r.rate) END AS rate
  FROM legs l JOIN cal c ON c.on_date = l.on_date AND c.account_rk = l.account_rk
  LEFT JOIN rate_day r ON r.currency_rk = c.currency_rk AND r.on_date = c.on_date
  GROUP BY c.on_date, c.account_rk, c.char_type, c.currency_code),
turnover_mart AS (
  SELECT on_date, account_rk,
         cre AS credit_amount, CAST(ROUND(cre * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
         deb AS debet_amount, CAST(ROUND(deb * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub,
         char_type
  FROM turn),
first_version AS (
  SELECT account_rk, arg_min(currency_rk, on_date) AS currency_rk, arg_min(currency_code, on_date) AS currency_code
  FROM cal GROUP BY account_rk),
opening AS (
  SELECT f.account_rk,
         CAST(COALESCE(CAST(b.balance_out AS DECIMAL(18,2)), 0) AS DECIMAL(23,8)) AS open_amt,
         CASE WHEN COALESCE(CAST(b.balance_out AS DECIMAL(18,2)), 0) = 0 THEN CAST(0 AS DECIMAL(23,8))
              ELSE CAST(ROUND(CAST(COALESCE(CAST(b.balance_out AS DECIMAL(18,2)), 0) AS DECIMAL(23,8))
              * CASE WHEN f.currency_code IN ('643', '810') THEN CAST(1 AS DECIMAL(14,8)) ELSE r.rate END, 8)
              AS DECIMAL(23,8)) END AS open_rub
  FROM first_version f
  LEFT JOIN bal b ON b.account_rk = f.account_rk AND b.on_date = DATE '2017-12-31'
  LEFT JOIN rate_day r ON r.currency_rk = f.currency_rk AND r.on_date = DATE '2017-12-31'),
balance_mart AS (
  SELECT c.on_date, c.account_rk, c.char_type, c.currency_rk, c.currency_code,
         CAST(o.open_amt + COALESCE(SUM(CASE c.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
              * (t.debet_amount - t.credit_amount)) OVER w, 0) AS DECIMAL(23,8)) AS balance_out,
         CAST(o.open_rub + COALESCE(SUM(CASE c.char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
              * (t.debet_amount_rub - t.credit_amount_rub)) OVER w, 0) AS DECIMAL(23,8)) AS balance_out_rub
  FROM cal c JOIN opening o ON o.account_rk = c.account_rk
  LEFT JOIN turnover_mart t ON t.on_date = c.on_date AND t.account_rk = c.account_rk
  WINDOW w AS (PARTITION BY c.account_rk ORDER BY c.on_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
