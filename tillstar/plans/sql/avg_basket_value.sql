SELECT
    round(
        ((sum(net) * 100000)::HUGEINT // nullif(count(net), 0))::BIGINT * 0.00001, 2
    )::DOUBLE AS avg_basket_value
FROM sales
