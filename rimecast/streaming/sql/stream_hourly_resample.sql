SELECT * FROM hourly_resample WHERE hourly_value IS NOT NULL
