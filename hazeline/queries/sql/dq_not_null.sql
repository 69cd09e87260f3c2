-- uses: pm25_measurements
SELECT unnest([
           checked.name FOR checked IN [
               {name: 'sensor_id', missing: sensor_id IS NULL},
               {name: 'datetime_utc', missing: datetime_utc IS NULL},
               {name: 'pm25_value', missing: pm25_value IS NULL}
           ] IF checked.missing
       ]) AS column_name,
       sensor_id, location_id, datetime_utc, pm25_value
FROM pm25_measurements
