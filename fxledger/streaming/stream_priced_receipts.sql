SELECT row_id, ledger_id, batch_id, date_id, income::DECIMAL(19,4) AS income_value, gain::DECIMAL(19,4) AS gain_value
FROM $valued_lots
