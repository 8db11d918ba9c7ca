-- Phone brands that each parent used on 2016-12-01.
SELECT DISTINCT d.user_id, b.brand
FROM parent_devices d
LEFT JOIN (SELECT id AS model, name AS brand FROM app_catalog WHERE kind = 'phone') b ON d.model = b.model
WHERE d.dt = DATE '2016-12-01'
