-- uses: features_by_close, tiers
SELECT scored.* EXCLUDE (core, secondary, minor), tier
FROM (
    SELECT *,
           checking + sight_account + credit_card + payroll AS core,
           term_deposit + mutual_funds + additional_card + insurance
               + account_autopay + card_autopay + mortgage AS secondary,
           transit_card + savings AS minor,
           (50 * core + 20 * secondary + 10 * minor)::DOUBLE AS product_points,
           (130 * core + 60 * secondary + 30 * minor)::DOUBLE AS holdings_score,
           1000 * debt_share AS debt_score,
           1000 * account_txns_norm AS account_score,
           200 * payment_txns_norm + 400 * categories_norm AS payments_score,
           product_points + 160 * debt_share + 80 * account_txns_norm + 160 * wallet_share
               + 80 * payment_txns_norm + 160 * categories_norm AS primacy_score
    FROM features_by_close
) AS scored
JOIN tiers ON round(primacy_score, 9) > above AND round(primacy_score, 9) <= up_to
