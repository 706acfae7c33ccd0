-- Each country name lower-cased with every space turned into '-'.
SELECT place, country, replace(lower(country), ' ', '-') AS slug FROM country_stats
