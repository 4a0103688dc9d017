-- Names of every extract header as loading names them.
WITH h AS (
  SELECT path, split_part(path, '_', 1) AS dataset, CAST(substr(path, strpos(path, '_') + 1, 6) AS INTEGER) AS fyear, header
  FROM extract_headers),
n AS (
  SELECT path, dataset, fyear, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS raw
  FROM (SELECT *, string_split(header, CASE WHEN fyear < 201920 THEN '|' ELSE ',' END) AS parts FROM h)),
s AS (
  SELECT path, dataset, fyear, position, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS source_name FROM n),
l AS (
  SELECT *, CASE WHEN dataset = 'ae'
                 THEN regexp_replace(regexp_replace(lower(source_name), '_([0-9])$', '_0\1'), '_$', '_02')
                 ELSE lower(source_name) END AS nm
  FROM s),
f AS (
  SELECT *, bool_or(nm = 'lsoa01') OVER (PARTITION BY path) AS has_lsoa, bool_or(nm = 'msoa01') OVER (PARTITION BY path) AS has_msoa
  FROM l),
r AS (
  SELECT path, dataset, fyear, position, source_name,
         CASE WHEN nm = 'soal' AND NOT has_lsoa THEN 'lsoa01'
              WHEN nm = 'soam' AND NOT has_msoa THEN 'msoa01'
              WHEN dataset = 'apc' AND nm = 'my_dob' THEN 'mydob'
              WHEN dataset = 'apc' AND nm = 'pctorgig02' THEN 'pctorig02'
              WHEN dataset = 'apc' AND nm = 'pctorgig06' THEN 'pctorig06'
              WHEN dataset = 'apc' AND nm = 'respect06' THEN 'respct06'
              ELSE nm END AS column_name
  FROM f)
SELECT path, dataset, fyear, position, source_name, column_name, 
  column_name = 'soal' OR (column_name = 'soam' AND bool_or(column_name = 'soal') OVER (PARTITION BY path)) AS dropped
FROM r
