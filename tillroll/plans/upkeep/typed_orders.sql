SELECT
    id,
    order_date,
    strftime(order_date, '%Y-%m') AS order_month,
    order_status,
    amount::DOUBLE AS order_total,
    item,
    (NUMBER(list_price))::DOUBLE AS total_sales,
    (NUMBER(order_count))::DOUBLE AS order_count,
    (NUMBER(rating))::DOUBLE AS rating,
    (NUMBER(average_rating))::DOUBLE AS average_rating,
    delivery_id
FROM (SELECT *, replace(total_sales, ',', '') AS list_price FROM sale)
