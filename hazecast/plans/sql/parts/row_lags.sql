-- The three lags of pm25 over the window named "series".
lag(pm25, 1) OVER series AS pm25_lag_1,
lag(pm25, 6) OVER series AS pm25_lag_6,
lag(pm25, 24) OVER series AS pm25_lag_24
