SELECT DISTINCT loaded_at::DATE AS run_date, date_trunc('month', run_date - INTERVAL 1 MONTH)::DATE AS period,
       last_day(period) AS period_end, (period - INTERVAL 1 MONTH)::DATE AS debt_month,
       (period - INTERVAL 2 MONTH)::DATE AS window_start, period - 60 AS accounts_not_before
FROM account_txns
WHERE day(loaded_at) = 4
