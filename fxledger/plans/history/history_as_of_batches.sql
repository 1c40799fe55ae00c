SELECT b.batch_id, ledger_id, count(*) AS lot_count, coalesce(sum(income_usd), 0)::DECIMAL(29,4) AS income_usd,
       coalesce(sum(exchange_value), 0)::DECIMAL(29,4) AS sold_usd, max(h.date_id) AS last_date_id
FROM load_batches b JOIN income_history h ON h.batch_id <= b.batch_id
WHERE end_batch_id IS NULL OR end_batch_id > b.batch_id
GROUP BY b.batch_id, ledger_id
