-- site rows per carrier and month (YYYY-MM) of their last update; unreadable dates form the null month
SELECT nom_op AS operateur,
  CASE WHEN regexp_full_match(date_maj, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?')
         THEN strftime(try_strptime(substr(date_maj, 1, 10), '%Y-%m-%d'), '%Y-%m')
       WHEN regexp_full_match(date_maj, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN strftime(try_strptime(date_maj, '%d/%m/%Y'), '%Y-%m')
  END AS month,
  CAST(count(*) AS BIGINT) AS sites
FROM site_records
GROUP BY ALL
