SELECT * FROM ifact
