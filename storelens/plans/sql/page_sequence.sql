SELECT * FROM pages
