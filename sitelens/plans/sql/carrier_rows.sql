-- Orange's site rows, any letter case
SELECT * FROM site_records WHERE lower(nom_op) = lower('orange')
