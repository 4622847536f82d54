SELECT * FROM bfact
