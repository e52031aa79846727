SELECT page_id, item_no::INTEGER AS item_no, item
FROM (SELECT page_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM readable_pages)
WHERE json_type(item, '$.hidden') = 'OBJECT'
