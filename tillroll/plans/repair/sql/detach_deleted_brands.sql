SELECT i._id, i.barcode, if(b._id IS NULL, brand_id, NULL) AS brand_id,
    b._id IS NOT NULL AS detached
FROM dim_items i LEFT JOIN (
    FROM dim_brands WHERE _id IN (SELECT target_id FROM delete_requests WHERE entity = 'brand')
) b ON b._id = i.brand_id
