, scope AS (
  SELECT account_rk, arg_max(account_number, data_actual_date) AS account_number,
         arg_max(char_type, data_actual_date) AS char_type, arg_max(currency_code, data_actual_date) AS currency_code
  FROM acc WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
  GROUP BY account_rk),
chap AS (
  SELECT lpad(CAST(ledger_account AS VARCHAR), 5, '0') AS ledger_account, arg_max(chapter, start_date) AS chapter
  FROM led WHERE start_date <= DATE '2018-01-31' AND (end_date IS NULL OR end_date >= DATE '2018-01-31')
  GROUP BY 1),
tsum AS (
  SELECT account_rk, SUM(debet_amount_rub) AS tdeb, SUM(credit_amount_rub) AS tcre
  FROM turnover_mart WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY account_rk),
per_acc AS (
  SELECT c.chapter, substr(s.account_number, 1, 5) AS ledger_account, s.char_type AS characteristic,
         s.currency_code IN ('643', '810') AS is_rub,
         COALESCE(o.open_rub, 0) AS bin, COALESCE(t.tdeb, 0) AS tdeb, COALESCE(t.tcre, 0) AS tcre,
         COALESCE(bo.balance_out_rub, 0) AS bout
  FROM scope s JOIN chap c ON c.ledger_account = substr(s.account_number, 1, 5)
  LEFT JOIN opening o ON o.account_rk = s.account_rk
  LEFT JOIN tsum t ON t.account_rk = s.account_rk
  LEFT JOIN balance_mart bo ON bo.account_rk = s.account_rk AND bo.on_date = DATE '2018-01-31')
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account, characteristic,
  CAST(SUM(CASE WHEN is_rub THEN bin ELSE 0 END) AS DECIMAL(23,8)) AS balance_in_rub,
  CAST(SUM(CASE WHEN is_rub THEN 0 ELSE bin END) AS DECIMAL(23,8)) AS balance_in_val,
  CAST(SUM(bin) AS DECIMAL(23,8)) AS balance_in_total,
  CAST(SUM(CASE WHEN is_rub THEN tdeb ELSE 0 END) AS DECIMAL(23,8)) AS turn_deb_rub,
  CAST(SUM(CASE WHEN is_rub THEN 0 ELSE tdeb END) AS DECIMAL(23,8)) AS turn_deb_val,
  CAST(SUM(tdeb) AS DECIMAL(23,8)) AS turn_deb_total,
  CAST(SUM(CASE WHEN is_rub THEN tcre ELSE 0 END) AS DECIMAL(23,8)) AS turn_cre_rub,
  CAST(SUM(CASE WHEN is_rub THEN 0 ELSE tcre END) AS DECIMAL(23,8)) AS turn_cre_val,
  CAST(SUM(tcre) AS DECIMAL(23,8)) AS turn_cre_total,
  CAST(SUM(CASE WHEN is_rub THEN bout ELSE 0 END) AS DECIMAL(23,8)) AS balance_out_rub,
  CAST(SUM(CASE WHEN is_rub THEN 0 ELSE bout END) AS DECIMAL(23,8)) AS balance_out_val,
  CAST(SUM(bout) AS DECIMAL(23,8)) AS balance_out_total
FROM per_acc GROUP BY chapter, ledger_account, characteristic
