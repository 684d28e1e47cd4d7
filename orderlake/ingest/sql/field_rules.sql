SELECT entity, path, rule_no,
       CASE WHEN path LIKE '%Set' OR path LIKE '%shopMoney' OR path IN ('', 'customer') THEN 'OBJECT'
            ELSE 'VARCHAR' END AS wanted_type,
       rtrim('$.' || path, '.') AS json_path
FROM (
    VALUES ('orders', ['', 'id', 'name', 'createdAt', 'processedAt', 'updatedAt', 'currencyCode',
                       'totalPriceSet', 'totalPriceSet.shopMoney', 'totalPriceSet.shopMoney.amount',
                       'subtotalPriceSet', 'subtotalPriceSet.shopMoney', 'subtotalPriceSet.shopMoney.amount',
                       'customer', 'customer.id']),
           ('products', ['', 'id', 'title', 'status', 'createdAt', 'updatedAt']),
           ('customers', ['', 'id', 'displayName', 'createdAt', 'updatedAt'])
) entities(entity, paths), unnest(paths) WITH ORDINALITY steps(path, rule_no)
