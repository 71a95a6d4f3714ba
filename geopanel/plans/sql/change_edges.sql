-- The first code of each notice line paired with every other distinct code.
WITH found AS (
  SELECT notice_id,
         list_transform(regexp_extract_all(text, '\((\d{2})-(\d{3})\)'),
                        lambda x: replace(replace(replace(x, '(', ''), ')', ''), '-', '')) AS all_codes
  FROM change_notices
),
firsts AS (
  SELECT notice_id,
         list_filter(all_codes, lambda x, i: list_position(all_codes, x) = i) AS codes
  FROM found
)
SELECT notice_id, codes[1] AS a, unnest(codes[2:]) AS b FROM firsts WHERE len(codes) >= 2
