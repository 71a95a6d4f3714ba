-- Events of the change log: the first wording of a statement decides kind and direction.
WITH said AS (
  SELECT unnest(string_split(trim(regexp_replace(regexp_replace(regexp_replace(
           lower(text), '\[[^\]]*\]', ' ', 'g'), '\([^()]*[^-()0-9][^()]*\)', ' ', 'g'), '\s+', ' ', 'g')),
         ' / ')) AS s
  FROM change_notices
),
wordings(wording, kind, gives) AS (
  VALUES ('known as', 'rename', TRUE), ('formerly', 'rename', FALSE), ('joined', 'merger', TRUE),
         ('took in', 'merger', FALSE), ('lost land to', 'annexation', TRUE),
         ('gained land from', 'annexation', FALSE), ('gave land to form', 'creation', TRUE),
         ('formed from land of', 'creation', FALSE), ('swapped land with', 'exchange', NULL)
),
parts AS (
  SELECT s, kind, gives,
         list_transform(regexp_extract_all(s, '\((\d{2}-\d{3})\)', 1), lambda c: replace(c, '-', '')) AS codes,
         try_strptime(regexp_extract(s, '\bon ([a-z]+ \d+, \d{4})', 1), '%B %-d, %Y')::DATE AS date,
         list_max(list_transform(regexp_extract_all(s, '([0-9,]+) residents', 1),
                                 lambda n: replace(n, ',', '')::BIGINT)) AS moved
  FROM said JOIN wordings ON contains(s, wording)
),
pairs AS (
  SELECT kind, coalesce(gives, codes[1] < other) AS forward, codes[1] AS unit, other, date,
         CASE WHEN len(list_distinct(codes)) = 2 THEN moved END AS moved
  FROM (SELECT *, unnest(list_distinct(codes)) AS other FROM parts)
  WHERE other <> codes[1] AND date IS NOT NULL
)
SELECT kind, CASE WHEN forward THEN unit ELSE other END AS from_fips,
       CASE WHEN forward THEN other ELSE unit END AS to_fips, date, max(moved) AS residents
FROM pairs GROUP BY ALL
