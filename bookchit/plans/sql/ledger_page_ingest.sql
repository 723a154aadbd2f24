SELECT * FROM elements
