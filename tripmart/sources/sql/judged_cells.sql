-- The rows of `cells`, with whether their text is a proper value of their kind.
SELECT *,
       CASE kind
           WHEN 'text' THEN true
           WHEN 'time' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
           WHEN 'integer' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
           ELSE regexp_full_match(text, '-?\d+(\.\d\d?)?') AND try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
       END IS TRUE AS fits
FROM cells
