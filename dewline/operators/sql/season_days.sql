-- The season of every month and day, written as one number: 321 is 21 March.
SELECT month_day,
       CASE WHEN month_day BETWEEN 321 AND 620 THEN 'Primavera'
            WHEN month_day BETWEEN 621 AND 920 THEN 'Estate'
            WHEN month_day BETWEEN 921 AND 1220 THEN 'Autunno'
            ELSE 'Inverno' END AS season
FROM range(101, 1232) AS days(month_day)
