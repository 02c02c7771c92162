-- The 15 indicators of the bars that the enclosing statement calls "series", ordered by "place".
WITH unfilled AS (SELECT *, close AS return_close FROM series)
SELECT * FROM (WITH series AS (SELECT * FROM unfilled) SELECT * FROM $indicators_by_return_close)
