-- Each brand's share of its top-level group's listings.
WITH e AS (SELECT coalesce(group0, '') AS group0, coalesce(marka, '') AS marka, ad_id FROM enriched_ads)
SELECT group0, marka, count(*) AS listings, count(DISTINCT ad_id) AS ads,
       count(*) / sum(count(*)) OVER (PARTITION BY group0) AS share
FROM e GROUP BY group0, marka
