WITH entries AS (
    SELECT DISTINCT ON (entry_id) * FROM demand_entries
),
spellings AS (
    SELECT name, spelling, count(*) AS n,
        trim(regexp_replace(upper(strip_accents(spelling)), '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g')) AS form
    FROM (
        UNPIVOT (SELECT site, product_need, product_series, product_brand, product_market, demand_type, product FROM entries)
        ON site, product_need, product_series, product_brand, product_market, demand_type, product
        INTO NAME name VALUE spelling
    )
    GROUP BY name, spelling
),
chosen AS (
    SELECT name, spelling, first_value(spelling) OVER (PARTITION BY name, form ORDER BY n DESC, spelling) AS best
    FROM spellings
)
SELECT
    entry_id,
    scenario,
    (SELECT best FROM chosen WHERE name = 'site' AND spelling = site) AS site,
    (SELECT best FROM chosen WHERE name = 'product_need' AND spelling = product_need) AS product_need,
    (SELECT best FROM chosen WHERE name = 'product_series' AND spelling = product_series) AS product_series,
    (SELECT best FROM chosen WHERE name = 'product_brand' AND spelling = product_brand) AS product_brand,
    (SELECT best FROM chosen WHERE name = 'product_market' AND spelling = product_market) AS product_market,
    (SELECT best FROM chosen WHERE name = 'demand_type' AND spelling = demand_type) AS demand_type,
    (SELECT best FROM chosen WHERE name = 'product' AND spelling = product) AS product,
    month,
    qty,
    note,
    loaded_at
FROM entries
