WITH priced AS (FROM fact_receipt_items WHERE item_price > 0),
medians AS (
    SELECT item_id, list(item_price ORDER BY item_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS priced_lines
    FROM priced GROUP BY item_id
)
SELECT _id AS line_id, item_id, item_price, median_price, priced_lines
FROM priced JOIN medians USING (item_id)
WHERE item_price > 10 * median_price OR 10 * item_price < median_price
