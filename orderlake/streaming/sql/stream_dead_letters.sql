-- uses: delivery_outcomes
SELECT arrival_seq, 'orders' AS entity, 0::BIGINT AS load_id, received_at AS rejected_at, problem AS fault,
       gid AS order_gid
FROM delivery_outcomes
WHERE outcome = 'rejected'
