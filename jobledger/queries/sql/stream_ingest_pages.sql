SELECT * FROM first_fetched
