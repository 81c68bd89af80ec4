SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) + 1 AS INTEGER) AS week_of_registration,
  count(*) AS number_of_runner FROM runners GROUP BY 1
