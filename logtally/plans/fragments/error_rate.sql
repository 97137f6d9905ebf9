-- Errors in percent of events, rounded half up to one decimal.
CAST((2000 * errors + events) // (2 * events) AS DOUBLE) / 10
