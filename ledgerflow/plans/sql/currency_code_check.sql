SELECT a.account_rk, a.data_actual_date, a.currency_rk, a.currency_code, c.currency_code AS directory_code, c.code_iso_char,
       CASE WHEN c.currency_rk IS NULL THEN NULL ELSE COALESCE(a.currency_code = c.currency_code, FALSE) END AS matches
FROM acc a LEFT JOIN cur c ON c.currency_rk = a.currency_rk AND c.data_actual_date <= a.data_actual_date
  AND (c.data_actual_end_date IS NULL OR c.data_actual_end_date >= a.data_actual_date)
QUALIFY row_number() OVER (PARTITION BY a.account_rk, a.data_actual_date ORDER BY c.data_actual_date DESC NULLS LAST) = 1
