SELECT service, vendorid,
    count(*) FILTER (payment_type_id = 0) AS flex_fare,
    count(*) FILTER (payment_type_id = 1) AS credit_card,
    count(*) FILTER (payment_type_id = 2) AS cash,
    count(*) FILTER (payment_type_id = 3) AS no_charge,
    count(*) FILTER (payment_type_id = 4) AS dispute,
    count(*) FILTER (payment_type_id = 5) AS unknown_payment,
    count(*) FILTER (payment_type_id = 6) AS voided,
    count(*) FILTER (payment_type_id NOT BETWEEN 0 AND 6) AS other_payment,
    count(*) AS trips, avg(tip_amount) FILTER (payment_type_id = 1) AS avg_card_tip
FROM {{trips}}
GROUP BY service, vendorid
