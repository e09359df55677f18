-- Common table expressions: a load that starts from empty tables.
start_users AS (SELECT '' AS _id WHERE false),
start_brands AS (SELECT '' AS _id, '' AS barcode WHERE false),
start_items AS (SELECT '' AS _id, '' AS barcode WHERE false),
start_receipts AS (SELECT '' AS _id WHERE false)
