SELECT version_id, ledger_id, date_id, lot_order, batch_id,
       if(h.end_batch_id > point, NULL, h.end_batch_id) AS end_batch_id,
       if(h.end_batch_id > point, NULL, changed_at) AS changed_at, ifnull(h.end_batch_id > point, false) AS reopened
FROM income_history h
JOIN (SELECT max(batch_id) AS point FROM load_batches WHERE created_at < TIMESTAMP '2022-07-01') ON batch_id <= point
