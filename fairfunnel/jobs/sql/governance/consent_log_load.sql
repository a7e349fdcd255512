-- A first load stores every answer as it is.
SELECT * FROM consent_log
