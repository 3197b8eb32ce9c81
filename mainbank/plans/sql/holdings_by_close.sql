-- uses: closes
SELECT DISTINCT variant, period, customer_id,
       coalesce(credit_card, 0) AS credit_card, coalesce(transit_card, 0) AS transit_card,
       coalesce(card_autopay, 0) AS card_autopay, coalesce(additional_card, 0) AS additional_card,
       coalesce(sight_account, 0) AS sight_account, coalesce(mortgage, 0) AS mortgage,
       coalesce(term_deposit, 0) AS term_deposit, coalesce(savings, 0) AS savings,
       coalesce(mutual_funds, 0) AS mutual_funds, coalesce(checking, 0) AS checking, coalesce(payroll, 0) AS payroll,
       coalesce(autopay_count >= 1, false)::INTEGER AS account_autopay,
       coalesce(ins_protection + ins_unemployment + ins_credit_life >= 1, false)::INTEGER AS insurance
FROM (
    SELECT variant, period, max(load_date) AS load_date
    FROM closes JOIN holdings ON load_date BETWEEN period AND last_day(period)
    GROUP BY ALL
) JOIN holdings USING (load_date)
