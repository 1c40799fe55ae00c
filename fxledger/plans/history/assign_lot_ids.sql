SELECT row_id, ledger_id,
       row_number() OVER (ORDER BY ledger_id, date_id, row_id)
           + (SELECT coalesce(max(version_id), 0) FROM income_history) AS lot_id
FROM $latest_book_lots
