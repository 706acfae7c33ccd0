-- The continent-by-code lookup as stored.
SELECT row_pos, cca2, continent FROM continent_codes
