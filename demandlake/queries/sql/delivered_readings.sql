SELECT * FROM hourly_readings
