SELECT
    item,
    count(*) AS kept_orders,
    count(*) FILTER (given BETWEEN 1 AND 10) AS ratings,
    avg(given) FILTER (given BETWEEN 1 AND 10) AS mean_rating,
    median(given::DOUBLE) FILTER (given BETWEEN 1 AND 10) AS median_rating,
    avg(stated) FILTER (stated BETWEEN 1 AND 10) AS stated_rating
FROM (SELECT item, NUMBER(rating) AS given, NUMBER(average_rating) AS stated FROM kept_sale)
WHERE item IS NOT NULL GROUP BY item
