-- uses: delivery_outcomes
WITH failures AS (
    SELECT arrival_seq, event_id, try(decode(body)) AS body_text, try_cast(body_text AS JSON) AS doc,
           [nullif(json_type(doc), 'OBJECT'),
            nullif(nullif(json_type(doc, '$.customer'), 'OBJECT'), 'NULL'),
            nullif(json_type(doc, '$.line_items'), 'ARRAY'),
            [kind FOR kind IN json_type(doc, '$.line_items[*]') IF kind <> 'OBJECT'][1]] AS misfits,
           list_position([kind IS NOT NULL FOR kind IN misfits], true) AS place
    FROM delivery_outcomes WHERE outcome = 'rejected' AND problem = 'parse'
)
SELECT arrival_seq, event_id,
       CASE WHEN body_text IS NULL THEN 'not_utf8' WHEN doc IS NULL THEN 'not_json'
            ELSE ['not_object', 'bad_customer', 'bad_line_items', 'bad_line'][place] END AS cause,
       CASE WHEN misfits[place] = 'VARCHAR' THEN 'string'
            WHEN misfits[place] IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(misfits[place]) END AS found_type
FROM failures
