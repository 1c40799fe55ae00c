WITH taxed AS (
    SELECT *, [round(if(calendar_year >= 2021 AND base > 5000000, 650000 + (base - 5000000) * 0.15,
                        greatest(base, 0) * 0.13))::DECIMAL(29,4)
               FOR base IN [q1, half_year, nine_months, full_year]] AS tax
    FROM $annual_income_statement
)
SELECT ledger_id, calendar_year, title, (full_year - gain_value)::DECIMAL(29,4) AS receipts_value, gain_value,
       greatest(full_year, 0)::DECIMAL(29,4) AS tax_base, tax[4] AS tax_value, tax[1] AS advance_q1,
       (tax[2] - tax[1])::DECIMAL(29,4) AS advance_half_year, (tax[3] - tax[2])::DECIMAL(29,4) AS advance_nine_months,
       (tax[4] - tax[3])::DECIMAL(29,4) AS final_payment
FROM taxed
