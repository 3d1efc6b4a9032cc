-- One row per delivery; repeated rows are exact copies.
SELECT DISTINCT * FROM deliveries
