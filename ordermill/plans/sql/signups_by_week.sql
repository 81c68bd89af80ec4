SELECT CAST(strftime(registration_date, '%U') AS INTEGER) AS week_of_registration, count(*) AS number_of_runner FROM runners GROUP BY 1
