-- uses: day_spine
SELECT request_id, point_id, w.date FROM day_spine d JOIN weather_raw w ON w.point_id = d.entity AND w.date = d.date
