SELECT b.on_date, b.currency_rk, CAST(net AS DECIMAL(23,8)) AS net_position,
       CAST(ROUND(net * CASE WHEN rub THEN CAST(1 AS DECIMAL(14,8)) ELSE r.rate END, 8) AS DECIMAL(23,8)) AS net_position_rub,
       n_accounts
FROM (SELECT on_date, currency_rk,
             COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'А'), 0) - COALESCE(SUM(balance_out) FILTER (WHERE char_type = 'П'), 0) AS net,
             bool_or(currency_code IN ('643', '810')) AS rub, COUNT(*) AS n_accounts
      FROM balance_mart GROUP BY 1, 2) b
LEFT JOIN rate_day r ON r.currency_rk = b.currency_rk AND r.on_date = b.on_date
