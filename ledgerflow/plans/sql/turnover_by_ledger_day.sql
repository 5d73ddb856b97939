, months AS (
  SELECT CAST(m AS DATE) AS first, last_day(CAST(m AS DATE)) AS last FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 MONTH) t(m)),
placed AS (
  SELECT m.first, a.account_rk, substr(arg_max(a.account_number, a.data_actual_date), 1, 5) AS ledger_account,
         arg_max(a.currency_code, a.data_actual_date) IN ('643', '810') AS is_rub
  FROM months m JOIN acc a ON a.data_actual_date <= m.last AND a.data_actual_end_date >= m.first
  GROUP BY m.first, a.account_rk),
chapters AS (
  SELECT m.first, lpad(CAST(l.ledger_account AS VARCHAR), 5, '0') AS ledger_account, arg_max(l.chapter, l.start_date) AS chapter
  FROM months m JOIN led l ON l.start_date <= m.last AND (l.end_date IS NULL OR l.end_date >= m.last)
  GROUP BY m.first, l.ledger_account),
turned AS (
  SELECT t.on_date, c.chapter, p.ledger_account,
         COALESCE(SUM(t.debet_amount_rub) FILTER (WHERE p.is_rub), 0) AS deb_rub, COALESCE(SUM(t.debet_amount_rub) FILTER (WHERE NOT p.is_rub), 0) AS deb_val,
         COALESCE(SUM(t.credit_amount_rub) FILTER (WHERE p.is_rub), 0) AS cre_rub, COALESCE(SUM(t.credit_amount_rub) FILTER (WHERE NOT p.is_rub), 0) AS cre_val
  FROM turnover_mart t JOIN placed p ON p.account_rk = t.account_rk AND p.first = date_trunc('month', t.on_date)
  JOIN chapters c ON c.first = p.first AND c.ledger_account = p.ledger_account
  GROUP BY t.on_date, c.chapter, p.ledger_account)
SELECT on_date, chapter, ledger_account, CAST(deb_rub AS DECIMAL(23,8)) AS turn_deb_rub, CAST(deb_val AS DECIMAL(23,8)) AS turn_deb_val,
       CAST(deb_rub + deb_val AS DECIMAL(23,8)) AS turn_deb_total, CAST(cre_rub AS DECIMAL(23,8)) AS turn_cre_rub,
       CAST(cre_val AS DECIMAL(23,8)) AS turn_cre_val, CAST(cre_rub + cre_val AS DECIMAL(23,8)) AS turn_cre_total
FROM turned
