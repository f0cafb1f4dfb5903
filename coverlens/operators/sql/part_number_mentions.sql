-- Listings whose title contains a trimmed catalog part number of five or more characters.
WITH parts AS (
  SELECT p AS part_number, count(*) AS catalog_lines FROM (
    SELECT regexp_replace(catalog_number,
      '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g') AS p
    FROM catalog_entries WHERE catalog_number IS NOT NULL)
  WHERE length(p) >= 5 GROUP BY p),
t AS (SELECT ad_id, title, count(*) AS listing_rows FROM enriched_ads WHERE title IS NOT NULL GROUP BY ad_id, title)
SELECT t.ad_id, t.title, parts.part_number, parts.catalog_lines, t.listing_rows
FROM t JOIN parts ON contains(lower(t.title), lower(parts.part_number))
