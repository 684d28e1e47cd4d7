-- uses: delivery_outcomes
SELECT arrival_seq, outcome, CASE WHEN outcome IN ('processed', 'rejected') THEN gid END AS order_gid,
       CASE WHEN outcome = 'rejected' THEN problem END AS fault
FROM delivery_outcomes
