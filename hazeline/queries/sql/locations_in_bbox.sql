-- uses: current_sites
SELECT box_id, current_sites.*
FROM aq_boxes
JOIN current_sites ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
