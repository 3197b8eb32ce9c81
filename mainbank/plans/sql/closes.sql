-- Every close that the statements look at. The variant 'baseline' is the ordinary close of each period; the others
-- change the debt lag or the window, or see only the ledger rows that had arrived by the closing day.
SELECT variant, period,
       CAST(period - to_months(debt_lag) AS DATE) AS debt_month,
       CAST(period - to_months(window_months - 1) AS DATE) AS window_start,
       CASE variant WHEN 'on_the_day' THEN period + INTERVAL '1 month 3 days' ELSE 'infinity' END AS loaded_before
FROM (
    SELECT variant, debt_lag, window_months,
           CAST(unnest(generate_series(first_period::DATE, last_period::DATE, INTERVAL 1 MONTH)) AS DATE) AS period
    FROM (VALUES ('baseline', 1, 3, '2023-08-01', '2024-01-01'),
                 ('open_month', 1, 3, '2024-02-01', '2024-02-01'),
                 ('on_the_day', 1, 3, '2023-12-01', '2024-01-01'),
                 ('debt_lag_2', 2, 3, '2024-01-01', '2024-01-01'),
                 ('window_6', 1, 6, '2024-01-01', '2024-01-01')
    ) AS variants(variant, debt_lag, window_months, first_period, last_period)
)
