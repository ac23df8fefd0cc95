SELECT gateway, file_name, batch_date, cells[1] AS txid, cells[2] AS createdat, cells[3] AS terminalid,
    cells[4] AS custphone, cells[5] AS txntypecode, cells[6] AS amount, cells[7] AS fee_charged, cells[8] AS status
FROM upload_cells WHERE latest
