WITH texts AS (
    SELECT row_id, ledger_id, batch_id, date_id || '||' || lot_order AS natural_key,
           concat_ws('||', date_id, lot_order, ifnull(round(income_usd, 2)::VARCHAR, 'null'),
                     ifnull(exchange_date_id::VARCHAR, 'null'), ifnull(round(exchange_value, 2)::VARCHAR, 'null'),
                     ifnull(round(exchange_rate, 2)::VARCHAR, 'null')) AS version_key
    FROM $stage_income_lots
),
hashed AS (
    SELECT *, [upper(regexp_replace(digest[1:16], '(..)(..)(..)(..)(..)(..)(..)(..)', '\4\3\2\1-\6\5-\8\7-')
                     || digest[17:20] || '-' || digest[21:32])
               FOR digest IN [sha256(natural_key), sha256(version_key)]] AS guids
    FROM texts
)
SELECT row_id, ledger_id, batch_id, guids[1] AS natural_key, guids[2] AS version_key FROM hashed
