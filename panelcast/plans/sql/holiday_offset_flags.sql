SELECT id, date,
       (date + 1 IN (SELECT date FROM holiday_events))::INT AS is_preholiday_1,
       (date - 1 IN (SELECT date FROM holiday_events))::INT AS is_postholiday_1,
       (date + 2 IN (SELECT date FROM holiday_events))::INT AS is_preholiday_2,
       (date - 2 IN (SELECT date FROM holiday_events))::INT AS is_postholiday_2,
       (date + 7 IN (SELECT date FROM holiday_events))::INT AS is_preholiday_7,
       (date - 7 IN (SELECT date FROM holiday_events))::INT AS is_postholiday_7
FROM daily_sales
