SELECT c.id, c.country_code, g.region
FROM store_customers c LEFT JOIN geo_lookup g ON g.country = c.country_code
