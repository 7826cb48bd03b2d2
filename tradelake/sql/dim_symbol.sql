SELECT * FROM dim_symbol
