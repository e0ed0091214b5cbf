-- each record's value as text
SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS value FROM carrier_messages
