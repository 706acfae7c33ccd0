-- The country statistics with the default columns.
SELECT place, country, cca2, cca3, pop2024, land_area_km FROM country_stats
