SELECT request_id, argument_name, item_position::INT AS item_position, item AS item_name,
    row_number() OVER (PARTITION BY request_id, argument_name ORDER BY item_position) = 1
        AS is_first
FROM request_items
WHERE NOT known
