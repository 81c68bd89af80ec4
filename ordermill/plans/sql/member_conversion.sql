, per AS (
  SELECT m.customer_id, m.join_date,
    sum(p.price) FILTER (WHERE p.order_date >= m.join_date - 30 AND p.order_date < m.join_date) AS sb,
    sum(p.price) FILTER (WHERE p.order_date >= m.join_date AND p.order_date < m.join_date + 30) AS sa
  FROM member_since m LEFT JOIN priced p ON m.customer_id = p.customer_id GROUP BY 1, 2)
SELECT CAST(date_trunc('month', join_date) AS DATE) AS join_month, count(*) AS members, count(sb) AS active_before,
  count(sa) AS active_after, CAST(coalesce(sum(sb), 0) AS DECIMAL(22,2)) AS spend_before,
  CAST(coalesce(sum(sa), 0) AS DECIMAL(22,2)) AS spend_after FROM per GROUP BY 1
