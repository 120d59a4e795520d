SELECT (SELECT corr_speed_altitude FROM speed_altitude) AS corr_speed_altitude
