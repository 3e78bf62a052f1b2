SELECT gender, sum(amount)::DOUBLE AS order_total FROM kept_pair GROUP BY gender
