-- The continent-by-name lookup as stored.
SELECT row_pos, country, continent FROM continent_names
