SELECT * FROM ${silver_load}
