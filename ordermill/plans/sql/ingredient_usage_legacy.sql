SELECT k.topping_name, CAST(sum(CASE
    WHEN k.topping_id IN (SELECT extras FROM pairs WHERE extras IS NOT NULL) THEN 2
    WHEN k.topping_id IN (SELECT exclusions FROM pairs WHERE exclusions IS NOT NULL) THEN 0 ELSE 1 END) AS BIGINT) AS times_used
FROM pairs p JOIN recipe_known k ON p.pizza_id = k.pizza_id GROUP BY 1
