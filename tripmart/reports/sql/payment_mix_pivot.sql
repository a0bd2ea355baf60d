SELECT pickup_year, pickup_month, pickup_borough,
       count(*) FILTER (payment_type_id = '1') AS credit_card,
       count(*) FILTER (payment_type_id = '2') AS cash,
       count(*) FILTER (payment_type_id = '3') AS no_charge,
       count(*) FILTER (payment_type_id = '4') AS dispute,
       count(*) FILTER (payment_type_id = '5') AS unknown_payment,
       count(*) FILTER (payment_type_id = '6') AS voided_trip,
       count(*) - count(payment_type_name) AS unlabelled,
       count(*) AS trips,
       fsum(if(payment_type_id = '1', total_amount, 0)) / fsum(total_amount) AS card_revenue_share
FROM ${fct_trips}
GROUP BY ALL
