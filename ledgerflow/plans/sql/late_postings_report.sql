SELECT src_file, file_date, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE oper_date < file_date) AS n_late,
       MIN(oper_date) AS earliest_oper_date,
       CAST(CASE WHEN MIN(oper_date) < file_date THEN file_date - MIN(oper_date) ELSE 0 END AS INTEGER) AS max_lag_days
FROM (SELECT *, strptime(regexp_extract(src_file, 'ft_posting_f_([0-9]{8})', 1), '%Y%m%d')::DATE AS file_date FROM ft_posting_f)
GROUP BY src_file, file_date
