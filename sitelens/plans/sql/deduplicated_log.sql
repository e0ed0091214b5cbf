-- one record per log position
SELECT DISTINCT * FROM carrier_messages
