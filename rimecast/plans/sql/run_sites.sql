-- Each run of a known site, numbered so that it can pose as a site of its own.
SELECT row_number() OVER (ORDER BY site_id, run_date) AS run_id, site_id, run_date, tz
FROM (SELECT DISTINCT site_id, run_date FROM weather_payloads) JOIN sites USING (site_id)
