-- uses: holdings_by_close, debt_shares_by_month, usage_by_close, profile_by_close, income_by_period, norms_by_close
SELECT DISTINCT h.*,
       coalesce(market_debt, 0) AS market_debt, coalesce(bank_debt, 0) AS bank_debt,
       coalesce(card_debt, 0) AS card_debt, coalesce(debt_share, 0) AS debt_share,
       coalesce(account_txns, 0) AS account_txns, coalesce(payment_txns, 0) AS payment_txns,
       coalesce(p.spend, 0) AS spend, coalesce(categories, 0) AS categories, coalesce(i.income, 0)::DOUBLE AS income,
       least(coalesce(p.spend / i.income, 0), 1) AS wallet_share,
       coalesce(account_txns_norm, 0) AS account_txns_norm, coalesce(payment_txns_norm, 0) AS payment_txns_norm,
       coalesce(categories_norm, 0) AS categories_norm
FROM holdings_by_close h
JOIN (SELECT variant, period, debt_month AS month FROM closes) USING (variant, period)
LEFT JOIN debt_shares_by_month USING (month, customer_id)
LEFT JOIN usage_by_close USING (variant, period, customer_id)
LEFT JOIN profile_by_close p USING (variant, period, customer_id)
LEFT JOIN norms_by_close USING (variant, period, customer_id)
LEFT JOIN income_by_period i USING (period, customer_id)
