WITH bikes AS (SELECT DISTINCT ON (reading_id) * FROM bike_hours),
maxima AS (
    SELECT max(abs(hour_of_day::DOUBLE)) AS m_hour_of_day,
           max(abs(temperature_c::DOUBLE)) AS m_temperature_c,
           max(abs(humidity_pct::DOUBLE)) AS m_humidity_pct,
           max(abs(wind_speed_ms::DOUBLE)) AS m_wind_speed_ms,
           max(abs(visibility_10m::DOUBLE)) AS m_visibility_10m,
           max(abs(dew_point_c::DOUBLE)) AS m_dew_point_c,
           max(abs(solar_radiation_mj_m2::DOUBLE)) AS m_solar_radiation_mj_m2,
           max(abs(rainfall_mm::DOUBLE)) AS m_rainfall_mm,
           max(abs(snowfall_cm::DOUBLE)) AS m_snowfall_cm
    FROM bikes
)
SELECT reading_id,
       hour_of_day::DOUBLE / CASE WHEN m_hour_of_day IS NULL OR m_hour_of_day = 0 THEN 1.0 ELSE pow(10, floor(log10(m_hour_of_day))) END AS hour_of_day,
       temperature_c::DOUBLE / CASE WHEN m_temperature_c IS NULL OR m_temperature_c = 0 THEN 1.0 ELSE pow(10, floor(log10(m_temperature_c))) END AS temperature_c,
       humidity_pct::DOUBLE / CASE WHEN m_humidity_pct IS NULL OR m_humidity_pct = 0 THEN 1.0 ELSE pow(10, floor(log10(m_humidity_pct))) END AS humidity_pct,
       wind_speed_ms::DOUBLE / CASE WHEN m_wind_speed_ms IS NULL OR m_wind_speed_ms = 0 THEN 1.0 ELSE pow(10, floor(log10(m_wind_speed_ms))) END AS wind_speed_ms,
       visibility_10m::DOUBLE / CASE WHEN m_visibility_10m IS NULL OR m_visibility_10m = 0 THEN 1.0 ELSE pow(10, floor(log10(m_visibility_10m))) END AS visibility_10m,
       dew_point_c::DOUBLE / CASE WHEN m_dew_point_c IS NULL OR m_dew_point_c = 0 THEN 1.0 ELSE pow(10, floor(log10(m_dew_point_c))) END AS dew_point_c,
       solar_radiation_mj_m2::DOUBLE / CASE WHEN m_solar_radiation_mj_m2 IS NULL OR m_solar_radiation_mj_m2 = 0 THEN 1.0 ELSE pow(10, floor(log10(m_solar_radiation_mj_m2))) END AS solar_radiation_mj_m2,
       rainfall_mm::DOUBLE / CASE WHEN m_rainfall_mm IS NULL OR m_rainfall_mm = 0 THEN 1.0 ELSE pow(10, floor(log10(m_rainfall_mm))) END AS rainfall_mm,
       snowfall_cm::DOUBLE / CASE WHEN m_snowfall_cm IS NULL OR m_snowfall_cm = 0 THEN 1.0 ELSE pow(10, floor(log10(m_snowfall_cm))) END AS snowfall_cm
FROM bikes, maxima
