-- Defaults appear eleven times (copy 0..10), others once.
SELECT c.*, CAST(k.copy AS INTEGER) AS copy
FROM credit_apps c JOIN (SELECT range AS copy FROM range(11)) k
  ON k.copy = 0 OR c.TARGET = 1
