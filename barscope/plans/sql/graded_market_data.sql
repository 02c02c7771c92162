-- All columns of market_data, with the rule vote and the statistics behind it.
WITH features AS (SELECT * FROM $market_data)
SELECT * FROM $votes
