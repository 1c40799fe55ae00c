WITH measured AS (
    SELECT row_id, ledger_id, income_usd, quantile_disc(income_usd, 0.5) OVER (PARTITION BY ledger_id) AS median_usd
    FROM $latest_book_rows
    WHERE income_usd > 0
    QUALIFY count(*) OVER (PARTITION BY ledger_id) >= 10
)
SELECT *, if(income_usd > median_usd, 'high', 'low') AS direction
FROM measured
WHERE income_usd > median_usd * 10 OR income_usd * 10 < median_usd
