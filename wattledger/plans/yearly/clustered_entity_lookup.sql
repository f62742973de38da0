-- The production rows of one exact spelling.
SELECT * FROM modern_renewable_prod WHERE entity = 'Chile'
