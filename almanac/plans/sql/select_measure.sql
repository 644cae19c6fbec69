-- Station, timestamp, ID and air temperature of every reading.
select station_name, measurement_timestamp, measurement_id, air_temperature from readings
