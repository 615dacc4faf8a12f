-- Raw invoice rows without Unicode white space at either end of a field.
SELECT regexp_replace(COLUMNS(*), '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
FROM facturas
